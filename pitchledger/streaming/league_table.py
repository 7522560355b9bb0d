"""League standings, updated incrementally from match results and their corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import DataStreamWriter

from pitchledger.functions.scoring import match_points, count_outcomes
from pitchledger.functions.text import cell_text
from pitchledger.operators.ranking import last_per_key
from pitchledger.plans.scraped import (
    LINEAGE_COLUMNS,
    SOURCE_ORDER,
    SQUAD_KEY,
    VIEW_KEY,
    has_score,
    get_valid_fixtures,
    with_goals,
)
from pitchledger.streaming.feed import LiveTable


def _build_match_views(raw_df: DataFrame) -> DataFrame:
    fixtures_df = with_goals(get_valid_fixtures(raw_df))
    is_league_result = cell_text("comp").eqNullSafe(col("league")) & has_score()
    return fixtures_df.select(
        *VIEW_KEY,
        *SOURCE_ORDER,
        "league",
        "season",
        "gf",
        "ga",
        is_league_result.alias("counts"),
    )


def _get_latest_views(views: DataFrame) -> DataFrame:
    return last_per_key(views, VIEW_KEY, SOURCE_ORDER)


def _aggregate_standings(views: DataFrame) -> DataFrame:
    scored, conceded = col("gf"), col("ga")
    grouped_by_team = views.where("counts").groupBy(*SQUAD_KEY)
    return grouped_by_team.agg(
        F.sum(match_points(scored, conceded)).alias("points"),
        F.sum(scored.cast("long")).alias("goals_for"),
        F.sum(conceded.cast("long")).alias("goals_against"),
        count("*").alias("matches_played"),
        *count_outcomes("gf", "ga"),
    )


class LiveLeagueTable(LiveTable):
    """Maintains ``standings`` from each team's latest record of each of its league matches.

    Match views and standings are both sharded by team, so a batch recomputes only the affected
    shards, and corrections need no retractions.
    """

    source = "raw_fixtures"
    columns = (*LINEAGE_COLUMNS, "match_date", "opponent", "comp", "gf", "ga")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        empty_df = _build_match_views(self.no_rows)
        self.views = self.sharded("views", empty_df, by="team")
        self.standings = self.sharded(
            "standings", _aggregate_standings(empty_df), by="team"
        )

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_shards = self.views.merge(batch_df, batch_id, _get_latest_views)
        self.standings.replace(
            affected_shards, _aggregate_standings(self.views.read(affected_shards))
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return _build_match_views(stream_df).writeStream.foreachBatch(self._update)

    def read(self) -> DataFrame:
        return self.standings.read()
