"""Tests for publishing the model to SQL stores and reading it back."""

import uuid
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError

from pitchledger.jobs import loading
from pitchledger.plans.cleaning import build_fixture_cleaner, build_player_cleaner
from pitchledger.plans.reports import Dashboard
from pitchledger.plans.scraped import SUMMER_BREAK, scraped_before
from pitchledger.sources import relational
from pitchledger.sources.model_store import ModelStore, read_model
from pitchledger.sources.relational import MissingTableError
from pitchledger.sources.schemas import MODEL_SCHEMAS
from pitchledger.sources.sql_stores import (
    SETTINGS_PREFIX,
    CatalogStore,
    JdbcStore,
    get_configured_store,
)
from pitchledger.sources.tables import read_raw
from pitchledger.stages import sql_load
from pitchledger.stages.load import load_batch
from pitchledger.stages.sql_load import upsert_into_store
from tests.support import assert_rows, physical_plan, settings


@pytest.fixture(params=["catalog", "jdbc"])
def store(request, spark, tmp_path):
    """Return an empty store. The JDBC variant runs Spark's bundled Derby in embedded mode."""
    name = f"store_{uuid.uuid4().hex}"
    if request.param == "jdbc":
        return JdbcStore(
            spark, {"url": f"jdbc:derby:memory:{name};create=true"}, connections=2
        )
    return CatalogStore(spark, name, str(tmp_path))


def test_republishing_overwrites_existing_tables(spark, awkward_dir, store):
    model = read_model(spark, awkward_dir)
    relational.publish(model.replacing(teams=model.teams.union(model.teams)), store)
    relational.publish(model, store)
    published = relational.read_published(store)
    for name in MODEL_SCHEMAS:
        assert published[name].dtypes == model[name].dtypes
        assert_rows(published[name], model[name].collect())
    expected = Dashboard(model).league_table().collect()
    assert_rows(Dashboard(published).league_table(), expected, ordered=True)


def test_resolves_match_table_and_column_aliases(spark, store):
    with pytest.raises(MissingTableError, match="match_ or match"):
        relational.resolve_table(store, "football_matches")

    match_date = date(2030, 8, 10)
    schema = "idmatch_ long, date_match date, idteamhome long, idteam_away long, idteam__away long"
    matches_df = spark.createDataFrame([(7, match_date, 1, None, 2)], schema)
    store.replace("match", matches_df.limit(0))
    store.replace("match_", matches_df)
    table = relational.resolve_table(store, "football_matches")
    assert (table.source_table, table.source_columns["away_team_id"]) == (
        "match_",
        "idteam__away",
    )
    assert_rows(table.rows, [(7, match_date, None, None, None, 1, 2, None, None)])


def read_cleaned_tables(spark, data_dir, predicate="true"):
    cleaners = build_fixture_cleaner(), build_player_cleaner()
    return [
        c.typed(read_raw(spark, data_dir, c.kind).where(predicate)) for c in cleaners
    ]


def collect_model_rows(model):
    return {name: set(model[name].collect()) for name in MODEL_SCHEMAS}


@pytest.fixture(scope="module")
def two_runs(spark, awkward_dir, tmp_path_factory):
    """Load earlier, then later scrapes into a Parquet store; return (batch, snapshot) per run."""
    model_store = ModelStore(spark, str(tmp_path_factory.mktemp("runs")))
    is_early = scraped_before(SUMMER_BREAK)
    batches = [
        read_cleaned_tables(spark, awkward_dir, cond) for cond in (is_early, ~is_early)
    ]
    return [
        (batch, collect_model_rows(load_batch(model_store, *batch).after))
        for batch in batches
    ]


def test_sql_load_retried_after_failure_matches_parquet_load(
    spark, store, two_runs, tmp_path, monkeypatch
):
    original_insert = type(store).insert

    def fail_on_results_insert(self, name, rows):
        if name == "resultatmatch":
            raise OSError("stopped")
        original_insert(self, name, rows)

    relational.create_schema(store)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(type(store), "insert", fail_on_results_insert)
        upsert_into_store(store, *two_runs[0][0], f"{tmp_path}/stopped")
    for run_no, (batch, expected) in enumerate(two_runs):
        upsert_into_store(store, *batch, f"{tmp_path}/run-{run_no}")
        assert collect_model_rows(relational.read_published(store)) == expected
    if isinstance(store, JdbcStore):
        with pytest.raises(Py4JJavaError, match="duplicate key"):
            store.insert(
                "saison",
                store.read("saison").selectExpr("-id_saison AS id_saison", "annee"),
            )


def test_sql_load_upserts_into_published_model_with_dirty_data(
    spark, awkward_dir, store, tmp_path
):
    relational.publish(read_model(spark, awkward_dir), store)
    upsert_into_store(
        store, *read_cleaned_tables(spark, awkward_dir), f"{tmp_path}/run"
    )
    model_store = ModelStore(spark, f"{tmp_path}/versions", seed=awkward_dir)
    expected = load_batch(model_store, *read_cleaned_tables(spark, awkward_dir)).after
    assert collect_model_rows(relational.read_published(store)) == collect_model_rows(
        expected
    )


def test_sql_load_skips_obsolete_row_join_without_duplicate_keys(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_materialize = sql_load.materialize
    plans = []

    def capture_plan_and_materialize(obsolete_df):
        plans.append(physical_plan(obsolete_df))
        return original_materialize(obsolete_df)

    monkeypatch.setattr(sql_load, "materialize", capture_plan_and_materialize)
    store = CatalogStore(spark, "without_repeats", f"{tmp_path}/store")
    relational.create_schema(store)
    upsert_into_store(
        store, *read_cleaned_tables(spark, awkward_dir), f"{tmp_path}/run"
    )
    assert len(plans) == 2 and not any("Join" in plan for plan in plans)


def test_recover_completes_update_interrupted_after_truncation(
    spark, tmp_path, monkeypatch
):
    store = CatalogStore(spark, "half_updated", str(tmp_path))
    store.replace(
        "scores", spark.range(3).selectExpr("id", "0 AS goals", "'kept' AS note")
    )

    def truncate_and_fail(*_):
        spark.sql("INSERT OVERWRITE half_updated.scores SELECT 1, 1, '' WHERE false")
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(CatalogStore, "recover", truncate_and_fail)
        store.update(
            "scores", spark.range(1).selectExpr("id", "7 AS goals"), spark.range(2, 3)
        )
    store.recover("scores")
    assert_rows(store.read("scores"), [(0, 7, "kept"), (1, 0, "kept")])


def test_sql_load_reports_table_metrics_per_run(spark, awkward_dir, two_runs):
    expected = []
    before = dict.fromkeys(MODEL_SCHEMAS, frozenset())
    for run_no, (_, after) in enumerate(two_runs, 1):
        for table, rows in after.items():
            goals = sum(
                row.asDict().get(name, 0)
                for row in rows
                for name in ("goals", "goals_for")
            )
            counts = len(rows), len(before[table]), len(before[table] - rows), goals
            expected.append((run_no, relational.PUBLISHED_NAMES[table][0], *counts))
        before = after
    assert any(row[4] for row in expected)
    assert_rows(loading.load_sql_store(spark, awkward_dir), expected)


def test_sql_load_reports_every_table_for_empty_input(spark, empty_dir):
    assert [row[2:] for row in loading.load_sql_store(spark, empty_dir).collect()] == [
        (0,) * 4
    ] * 14


def test_store_is_built_from_spark_config(spark):
    prefix = SETTINGS_PREFIX
    with settings(
        spark, {f"{prefix}database": "club", f"{prefix}location": "/shared/club"}
    ):
        assert get_configured_store(spark) == CatalogStore(
            spark, "club", "/shared/club"
        )
    with settings(
        spark, {f"{prefix}jdbc.url": "jdbc:derby:memory:x", f"{prefix}jdbc.user": "ana"}
    ):
        options = {"url": "jdbc:derby:memory:x", "user": "ana"}
        assert get_configured_store(spark) == JdbcStore(spark, options)


def test_model_views_are_queryable_with_sql(spark, awkward_dir):
    read_model(spark, awkward_dir).create_views()
    assert_rows(spark.sql("SELECT team FROM teams WHERE team_id = -1"), [["Alone"]])
