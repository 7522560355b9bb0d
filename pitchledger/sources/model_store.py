"""Versioned file storage for the model, with its large tables partitioned by season."""

import json
from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_replace,
    substring,
)
from pyspark.sql.types import StructType

from pitchledger.operators.projection import union_by_name
from pitchledger.sources import paths
from pitchledger.sources.model import FOREIGN_KEYS, ID_COLUMNS, Model
from pitchledger.sources.schemas import MODEL_SCHEMAS
from pitchledger.sources.tables import empty_table, read_table, table_path

SEASON_PARTITION_COLUMN = "season_folder"
# Maps each partitioned table to the foreign key that leads to the season in its natural key.
SEASON_JOIN_KEYS = {
    "teams": "season_id",
    "players": "team_id",
    "player_stats": "player_id",
    "football_matches": "home_team_id",
    "match_results": "match_id",
}
_VERSION_PREFIX = "version-"
_MANIFEST_FILE = "contents.json"


def season_partition_value() -> Column:
    """Sanitize ``season`` into a partition value. Collisions between unusual names are harmless."""
    sanitized = substring(regexp_replace(lower("season"), "[^0-9a-z-]", "_"), 1, 32)
    return coalesce(nullif(sanitized, lit("")), lit("none")).alias(
        SEASON_PARTITION_COLUMN
    )


def _with_season(model: Model, table: str) -> DataFrame:
    """Left-join ``season`` onto the table, leaving it null where a foreign key does not resolve."""
    if table not in SEASON_JOIN_KEYS:
        return model[table]
    join_key = SEASON_JOIN_KEYS[table]
    parent = FOREIGN_KEYS[table][join_key]
    seasons = _with_season(model, parent).select(ID_COLUMNS[parent], "season")
    return model[table].join(seasons.toDF(join_key, "season"), join_key, "left")


@dataclass(frozen=True)
class ManifestEntry:
    """A table's location and, if known, its row count and highest id in use.

    ``seasons`` maps each season partition to the version that stores it. If it is None, the table
    is stored unpartitioned in ``version``.
    """

    version: int
    seasons: Mapping[str, int] | None = None
    rows: int | None = None
    highest_id: int | None = None


class Snapshot:
    """The model as of one commit. Tables not in the manifest come from the seed, or are empty."""

    def __init__(
        self,
        store: "ModelStore",
        entries: Mapping[str, ManifestEntry],
        seed: str | None = None,
    ):
        self.entries = entries
        self.model = Model(self._open)
        self._store = store
        self._seed = seed

    def seasons(self, table: str) -> Mapping[str, int] | None:
        """Return the version of each season partition, or None if the table is unpartitioned."""
        return self.entries[table].seasons if table in self.entries else None

    def _open(self, table: str) -> DataFrame:
        spark = self._store.spark
        if (seasons := self.seasons(table)) is not None:
            return self._in_folders(table, seasons).drop(SEASON_PARTITION_COLUMN)
        if table in self.entries:
            return read_table(
                spark, self._store.folder(self.entries[table].version), table
            )
        if self._seed is not None and paths.exists(
            spark, table_path(self._seed, table)
        ):
            return read_table(spark, self._seed, table)
        return empty_table(spark, MODEL_SCHEMAS[table])

    def _in_folders(self, table: str, seasons: Collection[str]) -> DataFrame:
        spark = self._store.spark
        partitions = defaultdict(list)
        for season, version in self.seasons(table).items():
            if season in seasons:
                base_path = table_path(self._store.folder(version), table)
                partitions[base_path].append(
                    f"{base_path}/{SEASON_PARTITION_COLUMN}={season}"
                )
        schema = StructType(list(MODEL_SCHEMAS[table])).add(
            SEASON_PARTITION_COLUMN, "string"
        )
        dfs = [
            spark.read.schema(schema)
            .option("basePath", path)
            .parquet(*partitions[path])
            for path in partitions
        ]
        return union_by_name(dfs or [empty_table(spark, schema)])

    def to_rewrite(self, table: str, seasons: Collection[str]) -> DataFrame:
        """Return the given season partitions, or the whole table if it is not partitioned yet.

        The result includes the partition column if the table should be partitioned by season.
        """
        if table not in SEASON_JOIN_KEYS:
            return self.model[table]
        if self.seasons(table) is not None:
            return self._in_folders(table, seasons)
        return _with_season(self.model, table).select(
            *MODEL_SCHEMAS[table].names, season_partition_value()
        )


class ModelStore:
    """A single-writer store of numbered model versions under one root.

    A version contains only the tables and partitions it changes, plus a manifest that locates the
    rest. Readers see only committed versions, so an interrupted load does not affect them and is
    safe to retry. ``seed`` is a read-only folder of tables that provides the state before the
    first version.
    """

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None):
        self.spark = spark
        self.root = root
        self.seed = seed

    def versions(self) -> list[int]:
        """List all version numbers, including uncommitted ones."""
        return paths.list_folder_numbers(self.spark, self.root, _VERSION_PREFIX)

    def folder(self, version: int) -> str:
        """Return the folder that a version's tables are written to."""
        return f"{self.root}/{_VERSION_PREFIX}{version:06d}"

    def new_version(self) -> int:
        """Return the next version number. Numbers from interrupted loads are never reused."""
        return max(self.versions(), default=0) + 1

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest committed version."""
        entries = {}
        for folder in map(self.folder, reversed(self.versions())):
            if paths.is_committed(self.spark, folder):
                entries = json.loads(
                    paths.read_text(self.spark, f"{folder}/{_MANIFEST_FILE}")
                )
                break
        return Snapshot(
            self,
            {table: ManifestEntry(**entry) for table, entry in entries.items()},
            self.seed,
        )

    def current(self) -> Model:
        """Return the model at the latest committed version."""
        return self.snapshot().model

    def commit(
        self, version: int, changed_entries: Mapping[str, ManifestEntry]
    ) -> None:
        """Commit a fully written version as current. Unchanged tables keep their entries."""
        entries = {**self.snapshot().entries, **changed_entries}
        manifest = json.dumps(
            {table: asdict(entry) for table, entry in entries.items()}, indent=2
        )
        paths.write_text(
            self.spark, f"{self.folder(version)}/{_MANIFEST_FILE}", manifest
        )
        paths.commit(self.spark, self.folder(version))


def read_model(spark: SparkSession, folder: str) -> Model:
    """Read the current model version in ``folder``, or its plain tables if it is unversioned."""
    store = ModelStore(spark, folder, seed=folder)
    return (
        store.current()
        if store.versions()
        else Model(partial(read_table, spark, folder))
    )
