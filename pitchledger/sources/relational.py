"""Read and publish the model in a SQL store, using the dashboard's table and column names."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_format, lit
from pyspark.sql.types import (
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from pitchledger.runtime import run_concurrently
from pitchledger.sources.model import (
    FOREIGN_KEYS,
    ID_COLUMNS,
    LEVELS,
    UNIQUE_KEYS,
    Model,
)
from pitchledger.sources.schemas import MODEL_SCHEMAS
from pitchledger.sources.sql_stores import TableDefinition, SqlStore

# Published table and column names for each model table, with columns in model schema order.
PUBLISHED_NAMES = {
    "competitions": ("competition", "idcompetition nomcompetition"),
    "seasons": ("saison", "id_saison annee"),
    "teams": ("equipe", "idequipe nomequipe idcompetition idsaison"),
    "players": ("joueur", "idjoueur nomjoueur position nationalite id_equipe"),
    "player_stats": (
        "statistiquejoueur",
        "idstats idjoueur buts passesdecisives nbmatchesplayed cartonsjaunes cartonsrouges",
    ),
    "football_matches": (
        "match",
        "idmatch date_match heure round venue idteamhome idteam_away id_competition id_saison",
    ),
    "match_results": (
        "resultatmatch",
        "idresultat idmatch idequipe butsmarques butsconcedes resultat",
    ),
}
# Alternative spellings used by existing stores, in order of preference.
NAME_VARIANTS = {
    "match": ("match_", "match"),
    "idmatch": ("idmatch_", "idmatch"),
    "idteam_away": ("idteam__away", "idteam_away", "idteamaway"),
}


class MissingTableError(LookupError):
    """Raised when a model table is not found in the store under any of its name variants."""


def _published_column_mapping(table: str) -> dict[str, str]:
    return dict(
        zip(MODEL_SCHEMAS[table].names, PUBLISHED_NAMES[table][1].split(), strict=True)
    )


def _build_table_definition(table: str) -> TableDefinition:
    column_mapping = _published_column_mapping(table)
    return TableDefinition(
        name=PUBLISHED_NAMES[table][0],
        schema=StructType(
            [
                StructField(column_mapping[field.name], field.dataType)
                for field in MODEL_SCHEMAS[table]
            ]
        ),
        natural_key=[column_mapping[column] for column in UNIQUE_KEYS[table]],
        references={
            column_mapping[column]: (
                PUBLISHED_NAMES[parent][0],
                _published_column_mapping(parent)[ID_COLUMNS[parent]],
            )
            for column, parent in FOREIGN_KEYS[table].items()
        },
    )


def create_schema(store: SqlStore) -> None:
    """Create any missing model tables, empty and with their key constraints."""
    for definition in map(_build_table_definition, MODEL_SCHEMAS):
        if not any(map(store.has_table, _get_name_variants(definition.name))):
            store.create(definition)


def publish(model: Model, store: SqlStore) -> None:
    """Overwrite all seven model tables in the store, parent tables first."""

    def replace_table(table: str) -> None:
        name, columns = PUBLISHED_NAMES[table]
        store.replace(
            name, model[table].to(MODEL_SCHEMAS[table]).toDF(*columns.split())
        )

    for level in LEVELS:
        run_concurrently(
            model.teams.sparkSession, [partial(replace_table, table) for table in level]
        )


@dataclass(frozen=True)
class ResolvedTable:
    """A stored table mapped to the model schema, with its resolved source table and column names."""

    rows: DataFrame
    source_table: str
    source_columns: Mapping[str, str]

    def as_stored(self, df: DataFrame) -> DataFrame:
        """Select the model columns in both ``df`` and the store, aliased to their source names."""
        common_columns = [name for name in self.source_columns if name in df.columns]
        return df.select(
            *(col(name).alias(self.source_columns[name]) for name in common_columns)
        )


def _get_name_variants(name: str) -> Sequence[str]:
    return NAME_VARIANTS.get(name, (name,))


def source_table(store: SqlStore, table: str) -> str:
    """Resolve a model table to its name in the store."""
    names = _get_name_variants(PUBLISHED_NAMES[table][0])
    if (source_name := next(filter(store.has_table, names), None)) is None:
        raise MissingTableError(f"The store has no table {' or '.join(names)}.")
    return source_name


def resolve_table(store: SqlStore, table: str) -> ResolvedTable:
    """Read a stored table and conform it to the model schema, filling missing columns with null."""
    source_name = source_table(store, table)
    df = store.read(source_name)
    column_mapping = _published_column_mapping(table)
    source_fields = {field.name.lower(): field for field in df.schema}
    source_columns, select_exprs = {}, []
    for field in MODEL_SCHEMAS[table]:
        source_field = next(
            filter(
                None,
                map(source_fields.get, _get_name_variants(column_mapping[field.name])),
            ),
            None,
        )
        expr = lit(None)
        if source_field is not None:
            source_columns[field.name], expr = source_field.name, col(source_field.name)
            # JDBC returns TIME columns as timestamps.
            is_timestamp = isinstance(
                source_field.dataType, TimestampType | TimestampNTZType
            )
            if is_timestamp and field.dataType == StringType():
                expr = date_format(expr, "HH:mm:ss")
        select_exprs.append(expr.cast(field.dataType).alias(field.name))
    return ResolvedTable(df.select(*select_exprs), source_name, source_columns)


def read_published(store: SqlStore) -> Model:
    """Read the store's published tables as a model that any report can use."""
    return Model(lambda table: resolve_table(store, table).rows)
