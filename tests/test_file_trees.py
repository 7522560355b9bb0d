"""Test I/O on trees of small CSV files: direct from tasks on mounted disks, otherwise via Spark."""

import pytest

from pitchledger.sources import csv_files, file_trees
from pitchledger.sources.tables import read_table
from pitchledger.stages.extract import extract, read_extracted_files
from tests.support import assert_rows, physical_plan
from tests.test_outputs import read_csv_records

SECTIONS_SCHEMA = "name string, header array<string>, parts int, section string, rows array<array<string>>"
LINES_SCHEMA = "cell string, team string, line_no int"
# Synthetic values that require escaping in directory names or CSV fields.
EDGE_CASE_TEXTS = [
    "a/b:c=d%20 é",
    ' "x", y ',
    "\r",
    "1\r\n2\n",
    "#[^]{}\\?*'",
    "\ufeff\uffff😀",
]


def test_task_writer_matches_spark_writer(spark, tmp_path, monkeypatch):
    rows = [
        (name, ["a", "b,"], 1, "", [[name, None], ["", "z"]])
        for name in [*EDGE_CASE_TEXTS, None]
    ]
    sections_df = spark.createDataFrame(rows, SECTIONS_SCHEMA)

    def write_and_read_back(root):
        csv_files.write_csv_files(sections_df, str(root), "name")
        return {folder.name: read_csv_records(folder) for folder in root.glob("name=*")}

    task_output = write_and_read_back(tmp_path / "tasks")
    assert [part.name for part in tmp_path.glob("tasks/*/*")] == [
        "part-00000.csv"
    ] * len(rows)
    monkeypatch.setattr(file_trees, "mounted_path", lambda *_: None)
    assert task_output == write_and_read_back(tmp_path / "spark")


def test_task_reader_matches_spark_reader(spark, tmp_path, monkeypatch):
    contents = {
        "flat.csv": b"a\n1\n",
        "Old Boys/é%20.csv": b"made invalid for this test \xff",
        "league=A%2FB/season=2030/file_name=x.csv/part-00000.csv": b"b\n2\n",
        "a/b/c/d/e/deep.csv": b"c\n",
        **dict.fromkeys(["_temporary/x.csv", "a/.x.csv", "a/x.txt"], b"d\n"),
        "empty.csv": b"",
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    monkeypatch.setattr(file_trees, "BYTES_AT_ONCE", 5)
    task_reader_df = csv_files.read_team_folders(spark, str(tmp_path))
    assert task_reader_df.count() == 4
    assert not [name for name in task_reader_df.inputFiles() if name.endswith(".csv")]
    monkeypatch.setattr(file_trees, "mounted_path", lambda *_: None)
    assert_rows(
        task_reader_df, csv_files.read_team_folders(spark, str(tmp_path)).collect()
    )


def test_extracted_files_are_filtered_before_reading_contents(
    spark, awkward_dir, tmp_path
):
    extract(read_table(spark, awkward_dir, "site_pages"), str(tmp_path))
    team_files_df = read_extracted_files(spark, str(tmp_path), combined=False)
    post_read_plan, _ = physical_plan(team_files_df).split("MapInArrow")
    assert "Exchange" not in post_read_plan and "Filter" not in post_read_plan
    parts = [
        part
        for part in tmp_path.glob("files/*/*/*/*")
        if "=all_teams_" not in str(part)
    ]
    assert parts
    assert_rows(
        team_files_df.select("csv_text"),
        [[part.read_bytes().decode()] for part in parts],
    )


@pytest.mark.parametrize("mounted", [True, False])
def test_partition_is_fully_overwritten_as_it_grows_and_shrinks(
    spark, tmp_path, monkeypatch, mounted
):
    monkeypatch.setattr(csv_files, "ROWS_PER_TASK", 10)
    if not mounted:
        monkeypatch.setattr(file_trees, "mounted_path", lambda *_: None)
    cells = [*EDGE_CASE_TEXTS, "", None] * 4
    expected = {}
    for sizes in ({"Ashby": 8, "Dorn": 2, "": 1}, {"Dorn": 30}, {"Dorn": 3, "": 2}):
        batch = {
            team: [(cells[i], team, i) for i in range(size)]
            for team, size in sizes.items()
        }
        expected |= batch
        lines_df = spark.createDataFrame(sum(batch.values(), []), LINES_SCHEMA)
        csv_files.overwrite_csv_partitions(lines_df, str(tmp_path), "team")
        result_df = csv_files.read_csv_partitions(spark, str(tmp_path), lines_df.schema)
        assert_rows(result_df, sum(expected.values(), []))
    unchanged_dir = tmp_path / "team_dir=Ashby"
    assert [record["cell"] for record in read_csv_records(unchanged_dir)] == [
        *EDGE_CASE_TEXTS,
        "",
        "",
    ]
    assert (unchanged_dir / "part-00000.csv").exists() == mounted
    assert any(name.endswith(".csv") for name in result_df.inputFiles()) != mounted
