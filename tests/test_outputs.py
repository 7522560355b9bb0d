"""Test job output files by reading them without Spark, including after reruns."""

import csv
from collections import Counter
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pitchledger.jobs import dashboard, end_to_end, extraction, landing
from pitchledger.plans import page_exports
from pitchledger.plans.reports import Dashboard, Selection
from pitchledger.sources.csv_files import write_csv_files
from pitchledger.sources.model_store import read_model
from pitchledger.sources.tables import read_table
from pitchledger.stages import tiers
from pitchledger.stages.export import EXPORTS
from pitchledger.stages.ingest import ingest
from tests.by_hand import files
from tests.by_hand import pages as pages_by_hand
from tests.mini_league import SEASON_END
from tests.support import assert_rows, create_df, read_stored_rows, write_tables


def read_csv_records(directory):
    """Read all part files under a directory in path order, as dicts keyed by each file's header."""
    records = []
    for part in sorted(Path(directory).rglob("part-*")):
        with part.open(encoding="utf-8", newline="") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def to_csv_records(df):
    return [
        {
            name: "" if value is None else str(value)
            for name, value in row.asDict().items()
        }
        for row in df.collect()
    ]


def count_records_ignoring_blanks(records):
    return Counter(
        frozenset(item for item in record.items() if item[1]) for record in records
    )


def test_extract_overwrites_team_files_and_writes_their_union(
    spark, sample_dir, awkward_dir, tmp_path
):
    extraction.run_extract(spark, sample_dir, str(tmp_path))
    report = extraction.run_extract(spark, awkward_dir, str(tmp_path)).collect()
    for kind, count_col in (
        ("standard_stats", "stats_rows"),
        ("scores_fixtures", "fixture_rows"),
    ):
        records = []
        for combined in (tmp_path / "files").glob(
            f"*/*/file_name=all_teams_{kind}.csv"
        ):
            team_files = set(combined.parent.glob(f"*_{kind}*.csv")) - {combined}
            team_records = [
                record for file in team_files for record in read_csv_records(file)
            ]
            assert count_records_ignoring_blanks(
                read_csv_records(combined)
            ) == count_records_ignoring_blanks(team_records)
            records += team_records
        expected = [
            (link.team_name, link.team_url)
            for link in report
            for _ in range(link[count_col])
        ]
        assert expected
        assert sorted((row["team_name"], row["team_url"]) for row in records) == sorted(
            expected
        )


def test_extracted_files_can_be_ingested_and_cleaned(spark, sample_dir, tmp_path):
    report = extraction.run_extract(spark, sample_dir, f"{tmp_path}/scrape").collect()
    assert {
        part.suffix for part in (tmp_path / "scrape" / "files").rglob("part-*")
    } == {".csv"}
    ingested_df = ingest(spark, f"{tmp_path}/scrape", f"{tmp_path}/data")
    landed_df = landing.run_tiers(spark, f"{tmp_path}/data").join(
        ingested_df, "file_id"
    )
    actual = set(
        landed_df.select(
            "league", "season", "folder", "file_name", "kind", "bronze_rows"
        ).collect()
    )
    for link in report:
        for kind, row_count in (
            ("standard_stats", link.stats_rows),
            ("scores_fixtures", link.fixture_rows),
        ):
            assert (
                not row_count
                or (
                    link.league,
                    link.season,
                    None,
                    f"{link.slug}_{kind}.csv",
                    kind,
                    row_count,
                )
                in actual
            )


def test_large_file_is_split_into_parts_with_headers(spark, tmp_path):
    sections = [
        ("big.csv", ["a", "b,"], 3, f"{i:02}", [[str(i), "x"], [None, '"\n']])
        for i in range(30)
    ]
    sections.append(("small.csv", ["c"], 1, "", [[str(i)] for i in range(12)]))
    schema = "name string, header array<string>, parts int, section string, rows array<array<string>>"
    write_csv_files(spark.createDataFrame(sections, schema), str(tmp_path), "name")
    assert len(list((tmp_path / "name=big.csv").iterdir())) == 3
    records = read_csv_records(tmp_path / "name=big.csv")
    assert sorted(int(record["a"]) for record in records[::2]) == list(range(30))
    assert records[1::2] == [{"a": "", "b,": '"\n'}] * 30
    assert read_csv_records(tmp_path / "name=small.csv") == [
        {"c": str(i)} for i in range(12)
    ]


def test_multipart_combined_file_is_cleaned_as_one_file(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        page_exports,
        "file_sections",
        partial(page_exports.file_sections, rows_per_part=5),
    )
    counts_df = end_to_end.pages_to_tiers(spark, awkward_dir, str(tmp_path))
    assert any(
        len(list(file.iterdir())) > 1 for file in tmp_path.rglob("file_name=all_teams*")
    )
    assert_rows(
        counts_df, pages_by_hand.pages_to_tiers(pages_by_hand.stored_pages(awkward_dir))
    )


def test_landing_adds_only_new_files(spark, awkward_dir, tmp_path):
    subset_dir = write_tables(
        tmp_path / "some", team_files=read_stored_rows(awkward_dir, "team_files")[:50]
    )
    for input_dir in (subset_dir, awkward_dir, awkward_dir):
        landed_df = landing.land_bronze(spark, input_dir, str(tmp_path / "tiers"))
        assert_rows(landed_df, files.land_bronze(files.listed(input_dir)))


def test_rejected_file_is_quarantined_with_full_content(spark, awkward_dir, tmp_path):
    landing.quarantine_bad_files(spark, awkward_dir, str(tmp_path))
    rows_by_file_id = {
        row["file_id"]: row for row in read_stored_rows(tmp_path, "files")
    }
    for file in files.listed(awkward_dir):
        row = rows_by_file_id[file.file_id]
        if file.reason:
            assert (row["verdict"], row["reason"]) == ("quarantine", file.reason)
            assert (row["csv_text"], row["records"]) == (file.csv_text, None)
        else:
            assert row["verdict"] == "accepted"
            assert [
                (line["line_no"], line["cells"]) for line in row["records"]
            ] == file.lines()


def test_tiers_recover_after_failed_run(
    spark, sample_dir, awkward_dir, tmp_path, monkeypatch
):
    def simulate_failure(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(tiers, "clean_generic", simulate_failure)
        landing.run_tiers(spark, sample_dir, str(tmp_path))
    input_files = files.listed(awkward_dir)
    assert_rows(
        landing.run_tiers(spark, awkward_dir, str(tmp_path)),
        files.run_tiers(input_files),
    )
    quarantined_ids = pq.read_table(tmp_path / "quarantine.parquet")[
        "file_id"
    ].to_pylist()
    assert sorted(quarantined_ids) == sorted(
        file.file_id for file in input_files if file.reason
    )


def test_tiers_keep_extra_columns_and_leave_missing_optional_metrics_null(
    spark, tmp_path
):
    content = "Name,npxG+xAG,PrgC,Born\nAna Li,4.5,n/a,1999\n"
    file_row = (
        1,
        "League",
        "2030",
        "Old_Boys",
        "x_standard_stats.csv",
        SEASON_END,
        content,
    )
    tier_tables = tiers.build_tiers(
        create_df(spark, "team_files", [file_row]), str(tmp_path)
    )
    for tier in (tier_tables.silver, tier_tables.gold):
        players_df = tier["standard_stats"].select(
            "team", "player", "npxg_plus_xag", "prgc", "xg", "further"
        )
        assert_rows(
            players_df, [("Old Boys", "Ana Li", 4.5, 0.0, None, {"born": "1999"})]
        )


def test_end_to_end_pipeline_is_idempotent(spark, awkward_dir, tmp_path):
    end_to_end.pages_to_league_table(spark, awkward_dir, str(tmp_path))
    actual_df = end_to_end.pages_to_league_table(spark, awkward_dir, str(tmp_path))
    assert_rows(
        actual_df,
        pages_by_hand.pages_to_league_table(pages_by_hand.stored_pages(awkward_dir)),
    )


@pytest.mark.parametrize("job", [landing.union_stats_files])
def test_combined_csv_matches_latest_run(spark, sample_dir, awkward_dir, tmp_path, job):
    job(spark, sample_dir, str(tmp_path))
    result_df = job(spark, awkward_dir, str(tmp_path))
    columns = [name for name, data_type in result_df.dtypes if data_type != "double"]
    actual = [
        {name: record[name] for name in columns}
        for record in read_csv_records(tmp_path)
    ]
    assert count_records_ignoring_blanks(actual) == count_records_ignoring_blanks(
        to_csv_records(result_df.select(*columns))
    )


def test_exports_apply_selection_and_preserve_order_across_part_files(
    spark, uncoalesced, awkward_dir, tmp_path
):
    selection = Selection(nationalities=["qa QAA"], top_n=3)
    exported_df = dashboard.export_dashboard_reports(
        spark, awkward_dir, str(tmp_path), selection
    )
    reports = Dashboard(read_model(spark, awkward_dir), selection)
    expected = []
    for name, export in EXPORTS.items():
        records = read_csv_records(tmp_path / name)
        assert records == to_csv_records(export.report(reports))
        expected += [
            (name, row_no, record["team"]) for row_no, record in enumerate(records, 1)
        ]
    assert len(read_csv_records(tmp_path / "top_scorers.csv")) == 3
    assert len(list((tmp_path / "league_table.csv").glob("part-*"))) > 1
    assert_rows(exported_df.select("file_name", "row_no", "team"), expected)


def test_empty_report_overwrites_previous_export_with_header_only(
    spark, awkward_dir, tmp_path
):
    for selection in (Selection(), Selection(teams=["Nowhere"])):
        dashboard.export_dashboard_reports(spark, awkward_dir, str(tmp_path), selection)
    parts = (tmp_path / "best_defense.csv").glob("part-*")
    assert [part.read_text() for part in parts] == ["team,goals_conceded\n"]
