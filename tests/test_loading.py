"""Test the model store after loads and repairs, including repeated and interrupted runs."""

import random
from collections import Counter

import pytest

from pitchledger.jobs import dashboard, end_to_end, loading, loading_sql
from pitchledger.plans.reports import Selection
from pitchledger.sources.model import FOREIGN_KEYS, ID_COLUMNS
from pitchledger.sources.model_store import ModelStore, read_model
from pitchledger.sources.schemas import (
    FIXTURE_COLUMN_HEADERS,
    MODEL_SCHEMAS,
    PLAYER_COLUMN_HEADERS,
)
from pitchledger.stages import load
from tests import mini_league
from tests.awkward_tables import generate_edge_case_tables
from tests.by_hand import files
from tests.support import assert_rows, sql_connection, read_stored_rows, write_tables


def collect_model_rows(model):
    return {name: Counter(model[name].collect()) for name in MODEL_SCHEMAS}


@pytest.fixture(scope="module")
def stored(spark, awkward_dir):
    return collect_model_rows(read_model(spark, awkward_dir))


@pytest.fixture(scope="module")
def reloaded(spark, awkward_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("reloaded"))
    loading.reload_model(spark, awkward_dir, output_dir)
    return collect_model_rows(read_model(spark, output_dir))


def test_deduplicates_both_team_views_of_a_match(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", raw_fixtures=mini_league.raw_fixtures())
    output_dir = str(tmp_path / "model")
    loading.build_model(spark, data_dir, output_dir)

    def get_league_table(**filters):
        return dashboard.league_table(spark, output_dir, Selection(**filters))

    assert_rows(get_league_table(), mini_league.ALL_MATCHES_TABLE, ordered=True)
    assert_rows(
        get_league_table(competition="League", seasons=["2030"]),
        mini_league.LEAGUE_TABLE,
    )
    assert_rows(
        get_league_table(teams=["Polder FC", "Nowhere"]),
        mini_league.ALL_MATCHES_TABLE[1:2],
    )
    assert_rows(get_league_table(seasons=["1999"]), [])
    rejected_rows = read_stored_rows(
        f"{output_dir}/version-000001/refused", "scores_fixtures"
    )
    assert [(row["reason"], row["scraped_rows"]) for row in rejected_rows] == [
        ("bad_date", 1)
    ]


def test_reload_keeps_existing_rows_and_inserts_valid_keys(stored, reloaded):
    ids = {
        name: Counter(row[0] for row in rows.elements())
        for name, rows in reloaded.items()
    }
    for name, rows in reloaded.items():
        assert set(ids[name].values()) == {1}
        if name not in ("player_stats", "match_results"):
            assert stored[name] <= rows
        new_rows = rows - stored[name]
        assert new_rows
        for column, parent in FOREIGN_KEYS[name].items():
            assert {row[column] for row in new_rows} <= ids[parent].keys()


def test_new_ids_do_not_collide_with_orphaned_foreign_keys(stored, reloaded):
    for name, foreign_keys in FOREIGN_KEYS.items():
        for column, parent in foreign_keys.items():
            new_ids = {
                row[ID_COLUMNS[parent]] for row in reloaded[parent] - stored[parent]
            }
            assert new_ids.isdisjoint(row[column] for row in stored[name])


def test_stats_and_results_are_upserted_by_parent_id(spark, awkward_dir, monkeypatch):
    original_upsert = load.upsert
    captured_columns = {}

    def spy_upsert(table, stored, matched, key, id_column):
        captured_columns[id_column] = stored.columns
        return original_upsert(table, stored, matched, key, id_column)

    monkeypatch.setattr(load, "upsert", spy_upsert)
    counts_df = loading.reload_model(spark, awkward_dir)
    assert captured_columns == {
        "stats_id": ["player_id", "stats_id"],
        "result_id": ["match_id", "team", "result_id"],
    }
    with sql_connection(awkward_dir) as duck:
        assert_rows(counts_df, duck.sql(loading_sql.RELOAD_MODEL).fetchall())


def test_load_raises_on_id_overflow(spark, tmp_path):
    data_dir = write_tables(tmp_path, seasons=[(2**63 - 1, "2030")])
    with pytest.raises(OverflowError, match="seasons"):
        loading.load_competitions_seasons(spark, data_dir)


def test_reload_is_atomic_and_idempotent(
    spark, awkward_dir, stored, reloaded, tmp_path, monkeypatch
):
    def simulate_failure(*_):
        raise OSError("stopped")

    store = ModelStore(spark, str(tmp_path), seed=awkward_dir)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(load, "upsert", simulate_failure)
        loading.reload_model(spark, awkward_dir, store.root)
    assert collect_model_rows(store.current()) == stored
    for _ in range(2):
        loading.reload_model(spark, awkward_dir, store.root)
        assert collect_model_rows(store.current()) == reloaded


def test_single_season_batch_skips_other_season_partitions(
    spark, awkward_dir, tmp_path
):
    store = ModelStore(spark, f"{tmp_path}/model")
    loading.reload_model(spark, awkward_dir, store.root)
    before = collect_model_rows(store.current())
    other_season_files = [
        part
        for part in tmp_path.glob("model/*/*/season_folder=2021-2022/*")
        if "teams" not in part.parts[-3]
    ]
    backups = {part: part.read_bytes() for part in other_season_files}
    for part in other_season_files:
        part.write_bytes(b"made unreadable for this test")
    batch = [row | {"season": "2022"} for row in mini_league.raw_fixtures()]
    counts_df = loading.reload_model(
        spark, write_tables(tmp_path / "data", raw_fixtures=batch), store.root
    )
    for part, content in backups.items():
        part.write_bytes(content)

    new_partitions = {
        path.name for path in tmp_path.glob("model/version-000002/*/season_folder=*")
    }
    assert other_season_files and new_partitions == {"season_folder=2022"}
    after = collect_model_rows(store.current())
    for row in counts_df.collect():
        assert before[row.table_name] <= after[row.table_name]
        assert (row.rows_before, row.rows_after) == (
            before[row[0]].total(),
            after[row[0]].total(),
        )
    assert (after["match_results"] - before["match_results"]).total() == 10


def test_reload_ignores_row_order_and_duplicates(spark, reloaded, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    for name in ("raw_fixtures", "raw_player_stats"):
        tables[name] = random.Random(5).sample(tables[name] * 2, 2 * len(tables[name]))
    output_dir = str(tmp_path / "model")
    loading.reload_model(spark, write_tables(tmp_path / "data", **tables), output_dir)
    assert collect_model_rows(read_model(spark, output_dir)) == reloaded


def test_loading_files_matches_loading_equivalent_rows(spark, awkward_dir, tmp_path):
    def build_raw_rows(kind, headers):
        lineage_columns = ("file_id", "league", "season", "folder", "scraped_at")
        return [
            {name: getattr(file, name) for name in lineage_columns}
            | {name: file.get(cells, header) for name, header in headers.items()}
            | {"line_no": line_no}
            for file in files.listed(awkward_dir)
            if file.kind == kind and not file.reason and not file.combined
            for line_no, cells in file.silver()
        ]

    tables = generate_edge_case_tables(seed=1) | {
        "raw_fixtures": build_raw_rows("scores_fixtures", FIXTURE_COLUMN_HEADERS),
        "raw_player_stats": build_raw_rows("standard_stats", PLAYER_COLUMN_HEADERS),
    }
    from_rows_dir = str(tmp_path / "rows")
    from_files_dir = str(tmp_path / "files")
    expected_df = loading.reload_model(
        spark, write_tables(tmp_path / "data", **tables), from_rows_dir
    )
    assert_rows(
        end_to_end.files_to_model(spark, awkward_dir, from_files_dir),
        expected_df.collect(),
    )
    actual = collect_model_rows(read_model(spark, f"{from_files_dir}/model"))
    assert actual == collect_model_rows(read_model(spark, from_rows_dir))
