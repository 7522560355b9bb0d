"""Stage cleaned rows for a model load: aggregate them once, then assign ids table by table."""

from collections.abc import Callable, Collection
from concurrent.futures import Future
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, lit

from pitchledger.kinds import FIXTURES, PLAYER_STATS
from pitchledger.operators.merge import match_keys
from pitchledger.operators.projection import union_by_name
from pitchledger.operators.skew import MAX_BROADCAST_KEYS
from pitchledger.plans import loading
from pitchledger.plans.loading import LOAD_RULES, NAMES
from pitchledger.plans.model_checks import remap_foreign_key
from pitchledger.plans.natural_keys import get_teams_with_natural_key, get_team_names
from pitchledger.plans.scraped import SQUAD_KEY
from pitchledger.sources.model import FOREIGN_KEYS, ID_COLUMNS, Model
from pitchledger.sources.tables import table_path, write_table

# Above this id, the surrogate keys generated for a batch could overflow a bigint.
MAX_START_ID = 2**63 - 2**42
_AGGREGATORS = {
    FIXTURES: loading.condensed_fixtures,
    PLAYER_STATS: loading.condensed_players,
}
_STORED_TEAMS = "stored_teams"


class TableStats(NamedTuple):
    """A table's row count and highest id in use."""

    rows: int
    highest_id: int


def measure(model: Model) -> dict[str, TableStats]:
    """Compute each table's row count and highest id in a single scan of its id columns.

    Ids referenced by foreign keys count as used, so orphaned rows never end up linked to a new row.
    """
    tables_by_key = {
        table: {ID_COLUMNS[table]: table, **fks} for table, fks in FOREIGN_KEYS.items()
    }

    def compute_stats(table: str) -> DataFrame:
        agg_exprs = lit(table), count("*"), array(*map(F.max, tables_by_key[table]))
        return model[table].agg(*agg_exprs).toDF("table", "rows", "greatest_ids")

    stats = union_by_name(map(compute_stats, tables_by_key)).collect()
    highest_ids = dict.fromkeys(tables_by_key, 0)
    for table, _, max_ids in stats:
        for key_table, max_id in zip(
            tables_by_key[table].values(), max_ids, strict=True
        ):
            highest_ids[key_table] = max(highest_ids[key_table], max_id or 0)
    return {
        table: TableStats(row_count, highest_ids[table])
        for table, row_count, _ in stats
    }


def resolve_table_dependencies(tables: Collection[str]) -> list[str]:
    """Return the tables and their transitive foreign key dependencies, in dependency order."""
    required = set(tables)
    for table in reversed(LOAD_RULES):
        if table in required:
            required.update(FOREIGN_KEYS[table].values())
    return [table for table in LOAD_RULES if table in required]


class StagedBatch:
    """The staging tables of one load, each written under ``folder`` once its inputs are ready.

    ``start`` is the task submission function yielded by ``side_by_side``. The cleaned rows of each
    kind are scanned once. Rejected row counts per reason are written to the ``refused`` subfolder,
    and incoming rows to ``batch``.
    """

    def __init__(
        self,
        fixtures: DataFrame | None,
        players: DataFrame | None,
        folder: str,
        start: Callable[..., Future],
    ):
        self._folder = folder
        self._start = start
        self._staged: dict[str, Future[DataFrame]] = {}
        for kind, cleaned_df in ((FIXTURES, fixtures), (PLAYER_STATS, players)):
            if cleaned_df is not None:
                self._stage(kind, _AGGREGATORS[kind], cleaned_df)
                start(self._write_refused, kind)

    def _stage(
        self, name: str, build_plan: Callable[..., DataFrame], *args: object
    ) -> None:
        path = table_path(f"{self._folder}/batch", name)
        self._staged[name] = self._start(lambda: write_table(build_plan(*args), path))

    def _write_refused(self, kind: str) -> None:
        write_table(
            loading.count_rejected_rows(self.rows(kind)),
            table_path(f"{self._folder}/refused", kind),
        )

    def rows(self, name: str) -> DataFrame:
        """Return the named dataset (see ``loading.Batch``), blocking until it is staged."""
        if name == NAMES:
            kinds = [kind for kind in _AGGREGATORS if kind in self._staged]
            return union_by_name(
                loading.extract_scraped_names(self.rows(kind), kind) for kind in kinds
            )
        return self._staged[name].result()

    def match(
        self,
        target: Model,
        stats: Future[dict[str, TableStats]],
        tables: Collection[str],
    ) -> None:
        """Start resolving ids against ``target``. ``tables`` must include all their dependencies."""
        self._stored, self._sizes = target, stats
        parent_tables = {LOAD_RULES[table].owner for table in tables}
        self._stage(_STORED_TEAMS, self._stored_teams)
        for table in LOAD_RULES:
            if table in parent_tables:
                self._stage(f"stored_{table}", self._stored_keys, table)
            if table in tables:
                self._stage(table, self._matched, table)
            if table in parent_tables:
                self._stage(f"repeated_{table}", self.repeats, table)

    def _stored_teams(self) -> DataFrame:
        squad_keys = self.rows(NAMES).select(*SQUAD_KEY).distinct()
        return get_teams_with_natural_key(self._stored).join(
            squad_keys, list(SQUAD_KEY), "left_semi"
        )

    def _stored_keys(self, table: str) -> DataFrame:
        rule = LOAD_RULES[table]
        if rule.owner is None:
            teams = self.rows(_STORED_TEAMS) if FOREIGN_KEYS[table] else None
            df = rule.stored(self._stored, teams)
        else:
            id_mapping = self.rows(f"repeated_{rule.owner}")
            df = remap_foreign_key(
                self._stored[table], ID_COLUMNS[rule.owner], id_mapping
            )
            if "team" in rule.short_key:
                df = df.join(get_team_names(self._stored), "team_id")
        return df.select(*rule.short_key, ID_COLUMNS[table], *rule.inherited)

    def known(self, table: str) -> DataFrame:
        """Return the ids and short keys of existing rows that the batch may match."""
        future = self._staged.get(f"stored_{table}")
        return future.result() if future else self._stored_keys(table)

    def repeats(self, table: str) -> DataFrame:
        """Map existing duplicates of each batch key to the lowest id for that key, ``kept_id``."""
        join_keys = list(LOAD_RULES[table].short_key)
        id_column = ID_COLUMNS[table]
        duplicate_keys = self.rows(table).where(col("stored_rows") > 1)
        canonical_ids = duplicate_keys.select(
            *join_keys, col(id_column).alias("kept_id")
        )
        key_count = duplicate_keys.count()
        if key_count <= MAX_BROADCAST_KEYS:
            canonical_ids = (
                broadcast(canonical_ids) if key_count else canonical_ids.limit(0)
            )
        duplicates = (
            self.known(table)
            .join(canonical_ids, join_keys)
            .where(col(id_column) != col("kept_id"))
        )
        return duplicates.select(id_column, "kept_id")

    def _matched(self, table: str) -> DataFrame:
        rule = LOAD_RULES[table]
        highest_id = self._sizes.result()[table].highest_id
        if highest_id > MAX_START_ID:
            raise OverflowError(f"No ids are left for new rows of {table}.")
        existing_df = self.known(table)
        join_keys = rule.short_key
        # Keep the season column because it determines each row's partition.
        incoming_df = rule.incoming(self.rows).drop(
            *(set(rule.key) - {*join_keys, "season"})
        )
        return match_keys(
            incoming_df,
            existing_df,
            join_keys,
            ID_COLUMNS[table],
            highest_id,
            rule.inherited,
        )
