"""Merge a batch of scraped rows into the model store."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from pitchledger.functions.cells import null_to_zero
from pitchledger.operators.merge import insert_if_absent, upsert
from pitchledger.operators.ranking import first_per_key
from pitchledger.plans.loading import LOAD_RULES, NAMES, Batch
from pitchledger.plans.natural_keys import get_teams_with_natural_key
from pitchledger.runtime import side_by_side
from pitchledger.sources.model import ID_COLUMNS, Model
from pitchledger.sources.model_store import (
    SEASON_PARTITION_COLUMN,
    SEASON_JOIN_KEYS,
    ManifestEntry,
    ModelStore,
    Snapshot,
    season_partition_value,
)
from pitchledger.sources.schemas import MODEL_SCHEMAS
from pitchledger.sources.tables import table_path, write_table
from pitchledger.stages.batch import (
    TableStats,
    StagedBatch,
    measure,
    resolve_table_dependencies,
)


class WriteMetrics(NamedTuple):
    """Metrics observed while writing one table. ``seasons`` lists the partitions written."""

    keys_inserted: int
    keys_updated: int
    rows_replaced: int
    highest_id: int
    seasons: list[str] | None = None

    def size_after(self, before: TableStats) -> TableStats:
        row_count = (
            before.rows - self.rows_replaced + self.keys_updated + self.keys_inserted
        )
        return TableStats(row_count, max(before.highest_id, self.highest_id))


@dataclass(frozen=True)
class LoadResult:
    """The result of a load. A row is new if its id exceeds its table's maximum in ``before``."""

    after: Model
    batch: Batch
    before: Mapping[str, TableStats]
    changes: Mapping[str, WriteMetrics]

    def actions(self, table: str) -> DataFrame:
        """Return the written rows with a natural key, labeled 'inserted', 'updated' or 'kept'."""
        rule = LOAD_RULES[table]
        written_df = rule.stored(self.after, get_teams_with_natural_key(self.after))
        action = when(
            col(ID_COLUMNS[table]) > self.before[table].highest_id, "inserted"
        )
        if rule.overwrite:
            incoming_df = rule.incoming(self.batch).select(*rule.key, "serial")
            written_df = written_df.join(incoming_df, list(rule.key), "left")
            action = action.when(isnotnull("serial"), "updated")
        return written_df.withColumn("action", action.otherwise("kept")).drop("serial")

    def keys(self, table: str) -> DataFrame:
        """Return the lowest-id row for each natural key, with ``stored_id`` and ``is_new``."""
        id_column = ID_COLUMNS[table]
        is_new = col("action") == "inserted"
        return first_per_key(
            self.actions(table), LOAD_RULES[table].key, [id_column]
        ).withColumns({"stored_id": when(~is_new, col(id_column)), "is_new": is_new})

    def counts(self) -> DataFrame:
        """Return each loaded table's row counts before and after, with its write metrics."""

        def build_counts_struct(table: str, metrics: WriteMetrics) -> Column:
            counts = {
                "rows_before": self.before[table].rows,
                "keys_inserted": metrics.keys_inserted,
                "keys_updated": metrics.keys_updated,
                "rows_replaced": metrics.rows_replaced,
                "rows_after": metrics.size_after(self.before[table]).rows,
            }
            columns = (
                lit(count).cast("long").alias(name) for name, count in counts.items()
            )
            return struct(lit(table).alias("table_name"), *columns)

        table_counts = array(
            *(build_counts_struct(*item) for item in self.changes.items())
        )
        return self.after.seasons.sparkSession.range(1).select(inline(table_counts))


def _sizes(snapshot: Snapshot, tables: Collection[str]) -> dict[str, TableStats]:
    """Return table stats from the manifest, or compute them if any of ``tables`` has none."""
    cached_stats = {
        table: TableStats(entry.rows, entry.highest_id)
        for table, entry in snapshot.entries.items()
        if entry.rows is not None
    }
    return (
        cached_stats if cached_stats.keys() >= set(tables) else measure(snapshot.model)
    )


def _write_merged(
    table: str, stored_df: DataFrame, batch: StagedBatch, folder: str
) -> WriteMetrics:
    """Merge the batch into ``stored_df`` and write it, collecting metrics in the same pass."""
    rule = LOAD_RULES[table]
    id_column = ID_COLUMNS[table]
    replaced_count = col("stored_rows")
    partition_by = [SEASON_PARTITION_COLUMN] if table in SEASON_JOIN_KEYS else []
    target_df = stored_df.withColumn("stored_rows", lit(None).cast("long"))
    source_df = batch.rows(table).withColumns(
        dict.fromkeys(partition_by, season_partition_value())
    )
    if rule.overwrite:
        merged_df = upsert(
            target_df, batch.known(table), source_df, rule.short_key, id_column
        )
    else:
        merged_df = insert_if_absent(target_df, source_df)
    observation = Observation()
    observed_df = merged_df.observe(
        observation,
        count_if(replaced_count == 0).alias("keys_inserted"),
        count_if(replaced_count > 0).alias("keys_updated"),
        null_to_zero(F.sum(replaced_count)).alias("rows_replaced"),
        null_to_zero(F.max(id_column)).alias("highest_id"),
        *(collect_set(name).alias("seasons") for name in partition_by),
    )
    write_table(
        observed_df.drop("stored_rows"), table_path(folder, table), *partition_by
    )
    return WriteMetrics(**observation.get)


def load_batch(
    store: ModelStore,
    fixtures: DataFrame | None = None,
    players: DataFrame | None = None,
    tables: Collection[str] = tuple(MODEL_SCHEMAS),
    rebuild: bool = False,
) -> LoadResult:
    """Merge cleaned rows into a new version of ``tables`` and their parent tables, and commit it.

    Once an initial load has partitioned the tables by season, only the seasons in the batch are
    read and rewritten. With ``rebuild`` the load starts from an empty model.
    """
    snapshot = Snapshot(store, {}) if rebuild else store.snapshot()
    target_tables = resolve_table_dependencies(tables)
    version = store.new_version()

    def get_batch_seasons() -> list[str]:
        """Return the season partitions to read, or an empty list if no table is partitioned yet."""
        if all(snapshot.seasons(table) is None for table in target_tables):
            return []
        return [
            name
            for (name,) in batch.rows(NAMES)
            .select(season_partition_value())
            .distinct()
            .collect()
        ]

    def read_lookup_rows(table: str) -> DataFrame:
        """Read rows for key lookup. Teams are not pruned: an away team may be from any season."""
        if table == "teams" or snapshot.seasons(table) is None:
            return snapshot.model[table]
        return snapshot.to_rewrite(table, seasons_future.result()).drop(
            SEASON_PARTITION_COLUMN
        )

    def merge_table(table: str) -> WriteMetrics:
        stored_df = snapshot.to_rewrite(table, seasons_future.result())
        return _write_merged(table, stored_df, batch, store.folder(version))

    with side_by_side(store.spark) as submit:
        stats_future = submit(_sizes, snapshot, target_tables)
        batch = StagedBatch(fixtures, players, store.folder(version), submit)
        seasons_future = submit(get_batch_seasons)
        batch.match(Model(read_lookup_rows), stats_future, target_tables)
        write_futures = {table: submit(merge_table, table) for table in target_tables}
    metrics = {table: future.result() for table, future in write_futures.items()}

    def build_manifest_entry(table: str) -> ManifestEntry:
        seasons = metrics[table].seasons
        if seasons is not None:
            seasons = {
                **(snapshot.seasons(table) or {}),
                **dict.fromkeys(sorted(seasons), version),
            }
        return ManifestEntry(
            version, seasons, *metrics[table].size_after(stats_future.result()[table])
        )

    store.commit(
        version, {table: build_manifest_entry(table) for table in target_tables}
    )
    return LoadResult(store.current(), batch.rows, stats_future.result(), metrics)
