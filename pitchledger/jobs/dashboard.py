"""Jobs that build the dashboard's reports, filter options and saved-selection results."""

from pyspark.sql import DataFrame, SparkSession

from pitchledger.plans import saved_selections
from pitchledger.plans.reports import SELECT_ALL, Dashboard, Selection
from pitchledger.runtime import resolve_run_folder
from pitchledger.sources.model import Model
from pitchledger.sources.model_store import read_model
from pitchledger.sources.tables import read_table
from pitchledger.stages.export import export_reports, number_exported_records


def top_scorers(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Rank players by goals."""
    return Dashboard(read_model(spark, data_dir), selection).top_scorers()


def most_decisive(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Rank players by goals plus assists."""
    return Dashboard(read_model(spark, data_dir), selection).most_decisive()


def most_disciplined(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Rank players by cards in descending order, weighting a red card as three yellows."""
    return Dashboard(read_model(spark, data_dir), selection).most_disciplined()


def nationality_distribution(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Count each team's players by nationality."""
    return Dashboard(read_model(spark, data_dir), selection).nationality_distribution()


def total_goals_per_team(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Sum the goals scored and conceded by each team."""
    return Dashboard(read_model(spark, data_dir), selection).total_goals_per_team()


def avg_goals_per_match(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compute each team's average goals scored and conceded per match.

    Duplicate results add to the goal totals but not to the match count.
    """
    return Dashboard(read_model(spark, data_dir), selection).avg_goals_per_match()


def league_table(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Rank teams by points, goal difference and goals scored, using the stored results.

    Points are based on the stored outcome: three for a win and one for a draw.
    """
    return Dashboard(read_model(spark, data_dir), selection).league_table()


def best_defense(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Rank teams by goals conceded, fewest first."""
    return Dashboard(read_model(spark, data_dir), selection).best_defense()


def matches_played_per_team(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Count the matches for which each team has a result."""
    return Dashboard(read_model(spark, data_dir), selection).matches_played_per_team()


def top_scorer_per_team(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return one top scorer per team."""
    return Dashboard(read_model(spark, data_dir), selection).top_scorer_per_team()


def top_scorers_per_team_with_ties(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return each team's top scorers, including ties."""
    return Dashboard(
        read_model(spark, data_dir), selection
    ).top_scorers_per_team_with_ties()


def list_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all stored teams, sorted by name, for the team filter."""
    return Dashboard(read_model(spark, data_dir)).list_teams()


def list_nationalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct player nationalities for the nationality filter."""
    return Dashboard(read_model(spark, data_dir)).list_nationalities()


def player_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored player rows for the dashboard summary."""
    return Dashboard(read_model(spark, data_dir)).player_count()


def _read_model_and_requests(
    spark: SparkSession, data_dir: str
) -> tuple[Model, DataFrame]:
    return read_model(spark, data_dir), read_table(spark, data_dir, "report_requests")


def overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary counts of teams and players for each saved selection."""
    return saved_selections.build_overview(*_read_model_and_requests(spark, data_dir))


def filtered_player_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players by goals, influence and cards for each saved selection.

    Each ranking is limited to the selection's ``top_n`` rows (default 10, clamped to 3-50).
    """
    return saved_selections.build_player_rankings(
        *_read_model_and_requests(spark, data_dir)
    )


def filtered_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the league table rows for the teams in each saved selection."""
    return saved_selections.build_league_tables(
        *_read_model_and_requests(spark, data_dir)
    )


def nationality_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nationality counts for each saved selection's chart."""
    return saved_selections.build_nationality_drilldown(
        *_read_model_and_requests(spark, data_dir)
    )


def export_dashboard_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Export the ten reports as sorted CSV files and return the records read back from them."""
    root = resolve_run_folder(spark, "reports", out_dir)
    return number_exported_records(
        export_reports(read_model(spark, data_dir), root, selection)
    )
