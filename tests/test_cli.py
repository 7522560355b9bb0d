"""Test the CLI end to end, from team folders to exported reports. All names are fictional."""

import re
from pathlib import Path

import pytest

from pitchledger.cli import JOBS, main
from tests import mini_league
from tests.support import assert_rows, settings, read_stored_rows

PLAYERS_CSV = """\
Unnamed: 0_level_0 Player,Unnamed: 1_level_0 Nation,Unnamed: 4_level_0 MP,Performance Gls\r
Ana Li,qa QAA,3,3.0\r
"Bo, Jr",,2,1\r
Player,Nation,MP,Gls\r
Squad Total,,3,4\r
"""


@pytest.fixture
def scrape(tmp_path):
    contents = {
        "league_scores_fixtures.csv": mini_league.FIXTURES_CSV.encode(),
        "Vallée_City/Vallée City_standard_stats.csv": PLAYERS_CSV.encode(),
        "Vallée_City/notes.txt": b"not a table",
        "Northby_Town/Northby_Town_standard_stats.csv": b"Player\n\xff\xfe",
        "SILVER/Old_Boys/Old_Boys_standard_stats.csv": PLAYERS_CSV.encode(),
    }
    for name, content in contents.items():
        path = tmp_path / "my scrape" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(tmp_path / "my scrape")


def test_ingests_team_folders_and_exports_reports(spark, scrape, tmp_path):
    data_dir = f"{tmp_path}/data"
    out_dir = f"{tmp_path}/out"
    for _ in range(2):
        main(["ingest", scrape, data_dir, "--league", "League", "--season", "2030"])
    folders = [row["folder"] for row in read_stored_rows(data_dir, "team_files")]
    assert sorted(folders, key=str) == [None, "Northby_Town", "SILVER", "Vallée_City"]

    main(["run", "files_to_model", data_dir, "--out", out_dir])
    quarantined = read_stored_rows(f"{out_dir}/tiers", "quarantine")
    assert [(row["folder"], row["reason"]) for row in quarantined] == [
        ("Northby_Town", "no_text")
    ]

    table_path = f"{tmp_path}/table.parquet"
    main(
        [
            "run",
            "league_table",
            f"{out_dir}/model",
            "--competition",
            "League",
            "--save",
            table_path,
        ]
    )
    assert_rows(spark.read.parquet(table_path), mini_league.LEAGUE_TABLE)

    with settings(spark, {"spark.pitchledger.store.database": "from_the_command_line"}):
        main(["run", "publish_model", f"{out_dir}/model", "--out", f"{tmp_path}/store"])
        main(["export", f"{tmp_path}/reports", "--team", "Vallée City"])
    (scorers_path,) = (tmp_path / "reports" / "top_scorers.csv").glob("part-*")
    expected_lines = [
        "player,team,goals",
        "Ana Li,Vallée City,3",
        '"Bo, Jr",Vallée City,1',
    ]
    assert scorers_path.read_text(encoding="utf-8").splitlines() == expected_lines


def test_lists_every_job_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(JOBS)


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^### (\w+)$", job_docs, re.M) == list(JOBS)


def test_rejects_unsupported_job_option():
    with pytest.raises(SystemExit, match="list_teams takes no selection"):
        main(["run", "list_teams", "anywhere", "--team", "Ashby"])
