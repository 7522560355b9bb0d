"""Upsert scraped rows into the existing tables of a SQL store."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pitchledger.plans.loading import LOAD_RULES
from pitchledger.runtime import run_concurrently, materialize, side_by_side
from pitchledger.sources.model import ID_COLUMNS, LEVELS, Model
from pitchledger.sources.relational import resolve_table, source_table
from pitchledger.sources.sql_stores import SqlStore
from pitchledger.stages.batch import StagedBatch, measure


def upsert_into_store(
    store: SqlStore, fixtures: DataFrame, players: DataFrame, folder: str
) -> None:
    """Insert new cleaned rows into the store and update existing stats and results in place.

    Table definitions, ids and unaffected rows are preserved. Parent tables are written first, so
    an interrupted run leaves no dangling foreign keys and is safe to rerun. The report of rejected
    rows is written to ``folder``.
    """
    spark = fixtures.sparkSession
    for table in LOAD_RULES:
        store.recover(source_table(store, table))
    tables = {table: resolve_table(store, table) for table in LOAD_RULES}
    stored_model = Model(lambda table: tables[table].rows)

    def get_duplicate_ids(table: str) -> DataFrame:
        return materialize(batch.repeats(table).select(ID_COLUMNS[table]))

    with side_by_side(spark) as submit:
        batch = StagedBatch(fixtures, players, folder, submit)
        batch.match(stored_model, submit(measure, stored_model), LOAD_RULES)
        upsert_tables = [table for table, rule in LOAD_RULES.items() if rule.overwrite]
        duplicate_id_futures = {
            table: submit(get_duplicate_ids, table) for table in upsert_tables
        }

    def write_changes(table: str) -> None:
        target = tables[table]
        source_df = batch.rows(table)
        updates_df = source_df.where(col("stored_rows") > 0)
        if table in duplicate_id_futures and not updates_df.isEmpty():
            changes = map(
                target.as_stored, (updates_df, duplicate_id_futures[table].result())
            )
            store.update(target.source_table, *changes)
        store.insert(
            target.source_table,
            target.as_stored(source_df.where(col("stored_rows") == 0)),
        )

    for level in LEVELS:
        run_concurrently(spark, [partial(write_changes, table) for table in level])
