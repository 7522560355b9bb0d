"""Export the dashboard's ten reports as sorted CSV files."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    row_number,
)

from pitchledger.operators.projection import union_by_name
from pitchledger.plans.reports import SELECT_ALL, Dashboard, Selection
from pitchledger.runtime import run_concurrently
from pitchledger.sources.csv_files import materialize_as_csv
from pitchledger.sources.model import Model


@dataclass(frozen=True)
class ExportSpec:
    """A report and the measure column it is sorted by."""

    report: Callable[[Dashboard], DataFrame]
    measure: str


# Export specs keyed by output file name.
EXPORTS = {
    "top_scorers.csv": ExportSpec(Dashboard.top_scorers, "goals"),
    "decisive_players.csv": ExportSpec(Dashboard.most_decisive, "influence"),
    "discipline.csv": ExportSpec(Dashboard.most_disciplined, "discipline_score"),
    "nationalities.csv": ExportSpec(Dashboard.nationality_distribution, "count"),
    "goals_per_team.csv": ExportSpec(Dashboard.total_goals_per_team, "total_goals_for"),
    "avg_goals_per_match.csv": ExportSpec(
        Dashboard.avg_goals_per_match, "avg_scored_per_match"
    ),
    "league_table.csv": ExportSpec(Dashboard.league_table, "points"),
    "best_defense.csv": ExportSpec(Dashboard.best_defense, "goals_conceded"),
    "top_scorer_per_team.csv": ExportSpec(Dashboard.top_scorer_per_team, "goals"),
    "matches_per_team.csv": ExportSpec(
        Dashboard.matches_played_per_team, "matches_played"
    ),
}


def export_reports(
    model: Model, root: str, selection: Selection = SELECT_ALL
) -> dict[str, DataFrame]:
    """Overwrite each report's CSV folder under ``root`` and return DataFrames that read them back.

    The part files in each folder preserve the report's sort order.
    """
    dashboard = Dashboard(model, selection)

    def export_report(file_name: str) -> DataFrame:
        return materialize_as_csv(
            EXPORTS[file_name].report(dashboard), f"{root}/{file_name}"
        )

    with dashboard.sharing_totals():
        tasks = [partial(export_report, file_name) for file_name in EXPORTS]
        return dict(
            zip(EXPORTS, run_concurrently(model.teams.sparkSession, tasks), strict=True)
        )


def number_exported_records(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return each exported record's file name, row number in its report, team, detail and measure."""

    def select_records(file_name: str, report: DataFrame) -> DataFrame:
        detail_columns = [
            name for name in ("player", "nationality") if name in report.columns
        ]
        return report.select(
            lit(file_name).alias("file_name"),
            col("_metadata.file_name").alias("part"),
            # A single task reads each part file sequentially, so this id follows its row order.
            monotonically_increasing_id().alias("line"),
            "team",
            coalesce(*detail_columns, lit(None).cast("string")).alias("detail"),
            col(EXPORTS[file_name].measure).cast("double").alias("measure"),
        )

    records = union_by_name(select_records(*export) for export in reports.items())
    part_keys = ["file_name", "part"]
    cumulative_window = Window.partitionBy("file_name").orderBy("part")
    row_offset = F.sum("count").over(cumulative_window) - col("count")
    offsets = (
        records.groupBy(*part_keys)
        .count()
        .select(*part_keys, row_offset.alias("rows_before"))
    )
    row_no = col("rows_before") + row_number().over(
        Window.partitionBy(*part_keys).orderBy("line")
    )
    return records.join(offsets, part_keys).select(
        "file_name", row_no.alias("row_no"), "team", "detail", "measure"
    )
