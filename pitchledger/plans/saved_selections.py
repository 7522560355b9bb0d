"""Build reports for a whole table of saved selections in one pass.

The data is aggregated once and equi-joined to the requests on a scope: team if specified, otherwise
nationality, otherwise global. Nationality and global scopes are salted into buckets (``lane``) by
team hash to avoid hot join keys. Where a request selects far more rows than its report shows, the
rows are reduced per scope first, so the cost does not grow with requests times rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
)

from pitchledger.functions.scoring import sum_measures
from pitchledger.operators.ranking import top_per_key
from pitchledger.plans.reports import (
    DEFAULT_TOP_N,
    STANDINGS_COLUMNS,
    Dashboard,
    discipline_score,
    goal_contributions,
)
from pitchledger.runtime import materialize
from pitchledger.sources.model import Model

MIN_TOP_N = 3
MAX_TOP_N = 50
ALL = "(All)"
NUM_BUCKETS = 64


def _scope_join_key(
    team: Column | None = None,
    nationality: Column | None = None,
    lane: Column | int = 0,
) -> Column:
    """Build a null-safe join key by wrapping the scope fields in a struct."""
    key_parts = {"team": team, "nationality": nationality}
    fields = (
        lit(value).cast("string").alias(name) for name, value in key_parts.items()
    )
    return struct(*fields, lit(lane).alias("lane"))


def _normalize_requests(requests: DataFrame) -> DataFrame:
    """Replace null filter arrays with empty ones and remove null and duplicate elements."""
    array_cols = ("team_names", "nationalities")
    return requests.withColumns(
        {
            name: array_distinct(array_compact(coalesce(name, array())))
            for name in array_cols
        }
    )


def _is_selected(filter_col: str, value_col: str) -> Column:
    return (size(filter_col) == 0) | array_contains(filter_col, col(value_col))


def _explode_request_scopes(requests: DataFrame, for_players: bool) -> DataFrame:
    """Return one row per request and ``scope``. Nationalities apply only if ``for_players``."""
    has_team_filter = size("team_names") > 0
    bucket = col("lane")
    buckets = sequence(lit(0), when(has_team_filter, 0).otherwise(NUM_BUCKETS - 1))
    scopes = when(
        has_team_filter, transform("team_names", lambda team: _scope_join_key(team))
    )
    if for_players:
        nationality_scopes = transform(
            "nationalities", lambda x: _scope_join_key(nationality=x, lane=bucket)
        )
        scopes = scopes.when(size("nationalities") > 0, nationality_scopes)
    salted = _normalize_requests(requests).withColumn("lane", explode(buckets))
    return salted.withColumn(
        "scope", explode(scopes.otherwise(array(_scope_join_key(lane=bucket))))
    )


def _explode_row_scopes(df: DataFrame, *scope_cols: str) -> DataFrame:
    """Replicate each row for the global scope and for the scope of each of ``scope_cols``."""
    bucket = pmod(F.hash("team"), lit(NUM_BUCKETS))
    scopes = {
        "team": _scope_join_key(col("team")),
        "nationality": _scope_join_key(None, col("nationality"), bucket),
    }
    join_keys = array(
        _scope_join_key(lane=bucket), *(scopes[name] for name in scope_cols)
    )
    return df.withColumn("scope", explode(array_distinct(join_keys)))


def build_overview(model: Model, requests: DataFrame) -> DataFrame:
    """For each request, count all teams, the selected team names with results, and all players."""
    result_team_ids = model.match_results.select("team_id").distinct()
    team_names = (
        model.teams.join(result_team_ids, "team_id", "left_semi")
        .select("team")
        .distinct()
    )
    counts = (
        _explode_row_scopes(team_names, "team")
        .groupBy("scope")
        .agg(count("*").alias("teams_with_results"))
    )
    return (
        _explode_request_scopes(requests, for_players=False)
        .join(counts, "scope", "left")
        .groupBy("request_id")
        .agg(*sum_measures("teams_with_results"))
        .select(
            "request_id",
            model.teams.agg(count("*")).scalar().alias("teams"),
            "teams_with_results",
            Dashboard(model).player_count().scalar().alias("players"),
        )
    )


def build_league_tables(model: Model, requests: DataFrame) -> DataFrame:
    """Return the league table rows for each request's teams."""
    standings = _explode_row_scopes(Dashboard(model).team_totals, "team")
    selected = standings.join(
        _explode_request_scopes(requests, for_players=False), "scope"
    )
    return selected.select("request_id", "team", *STANDINGS_COLUMNS)


def build_nationality_drilldown(model: Model, requests: DataFrame) -> DataFrame:
    """Return each request's nationality counts, filtered to its ``chart_team`` if one is set."""
    is_unfiltered = coalesce("chart_team", lit(ALL)) == ALL
    chart_teams = when(is_unfiltered, col("team_names")).otherwise(array("chart_team"))
    valid_requests = _normalize_requests(requests).where(
        is_unfiltered | _is_selected("team_names", "chart_team")
    )
    return (
        _explode_row_scopes(Dashboard(model).nationality_counts, "team", "nationality")
        .join(
            _explode_request_scopes(
                valid_requests.withColumn("team_names", chart_teams), for_players=True
            ),
            "scope",
        )
        .where(_is_selected("nationalities", "nationality"))
        .select("request_id", "team", "nationality", "count")
    )


def _score_columns() -> dict[str, Column]:
    return {
        "top_scorers": col("goals"),
        "most_decisive": goal_contributions(),
        "most_disciplined": discipline_score(),
    }


def _rank_players(players: DataFrame, *partition_cols: str) -> DataFrame:
    """Return the top ``MAX_TOP_N`` players per ``report`` and ``partition_cols``."""
    scores = _score_columns()
    scored = players.withColumns(scores).unpivot(
        players.columns, list(scores), "report", "score"
    )
    return top_per_key(
        scored,
        [*partition_cols, "report"],
        [desc("score"), "player", "team"],
        MAX_TOP_N,
    )


def _get_ranking_candidates(players: DataFrame) -> DataFrame:
    """Return the players who could appear in a ranking across all teams.

    A player outside the top ``MAX_TOP_N`` of their nationality cannot rank under any nationality
    filter. A player stored with several nationalities has totals that depend on the filter, so
    they are ranked in a separate partition.
    """
    has_multiple_nationalities = (
        count("*").over(Window.partitionBy("player", "team")) > 1
    )
    keyed = players.withColumn(
        "apart", when(has_multiple_nationalities, struct("player", "team"))
    )
    return (
        _rank_players(keyed, "nationality", "apart").select(*players.columns).distinct()
    )


def build_player_rankings(model: Model, requests: DataFrame) -> DataFrame:
    """Build the three player rankings for each request, limited to its clamped ``top_n``.

    Requests without a team filter are joined only to the ranking candidates.
    """
    sums = sum_measures("goals", "assists", "yellows", "reds")
    players = materialize(
        Dashboard(model).stats.groupBy("player", "team", "nationality").agg(*sums)
    )
    requested_top_n = coalesce("top_n", lit(DEFAULT_TOP_N))
    top_n = least(greatest(requested_top_n, lit(MIN_TOP_N)), lit(MAX_TOP_N))
    selected = (
        players.withColumn("scope", _scope_join_key(col("team")))
        .union(_explode_row_scopes(_get_ranking_candidates(players), "nationality"))
        .join(_explode_request_scopes(requests, for_players=True), "scope")
        .where(_is_selected("nationalities", "nationality"))
        .groupBy("request_id", top_n.alias("places"), "player", "team")
        .agg(*sums)
    )
    return (
        _rank_players(selected, "request_id")
        .where(col("place") <= col("places"))
        .select("request_id", "report", "place", "player", "team", "score")
    )
