"""Repairs of the stored model. Each commits a new version and returns what it changed."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from pitchledger.operators.projection import union_by_name
from pitchledger.plans import model_checks
from pitchledger.runtime import checkpoint, run_concurrently
from pitchledger.sources.model import FOREIGN_KEYS, ID_COLUMNS, LEVELS
from pitchledger.sources.model_store import ManifestEntry, ModelStore
from pitchledger.sources.tables import table_path, write_table


def repair_results(store: ModelStore) -> DataFrame:
    """Recompute goals conceded and match outcomes from goals scored."""
    model = store.current()
    version = store.new_version()
    folder = store.folder(version)
    repairs_df = write_table(
        model_checks.repair_stale_results(model), table_path(folder, "repairs")
    )
    results_df = model_checks.apply_repairs(model.match_results, repairs_df)
    write_table(results_df, table_path(folder, "match_results"))
    store.commit(version, {"match_results": ManifestEntry(version)})
    return repairs_df


def merge_duplicate_keys(store: ModelStore) -> DataFrame:
    """Deduplicate each table by natural key and remap foreign keys to the surviving rows.

    Merging two teams can create duplicate players, so parent tables are processed first. Match
    results keep the newest row, since it is the current one; other tables keep the oldest. A
    player's duplicate stats rows are summed, matching how reports aggregate them.
    """
    model = store.current()
    version = store.new_version()
    folder = store.folder(version)
    id_mappings: dict[str, DataFrame] = {}

    def deduplicate_table(table: str) -> None:
        df, id_column = model[table], ID_COLUMNS[table]
        for column, parent in FOREIGN_KEYS[table].items():
            df = model_checks.remap_foreign_key(df, column, id_mappings[parent])
        df = checkpoint(df)
        duplicates_df = model_checks.find_duplicate_keys(
            df, table, keep_newest=table == "match_results"
        )
        id_mappings[table] = write_table(
            duplicates_df.select(id_column, "kept_id"),
            table_path(f"{folder}/merged", table),
        )
        if table == "player_stats":
            deduplicated_df = model_checks.merge_duplicate_stats(df)
        else:
            deduplicated_df = df.join(id_mappings[table], id_column, "left_anti")
        write_table(deduplicated_df, table_path(folder, table))

    for level in LEVELS:
        run_concurrently(
            store.spark, [partial(deduplicate_table, table) for table in level]
        )
    store.commit(version, dict.fromkeys(id_mappings, ManifestEntry(version)))
    return union_by_name(
        mapping_df.toDF("row_id", "kept_id").select(lit(table).alias("table_name"), "*")
        for table, mapping_df in id_mappings.items()
    )
