"""The relational data model: seven tables and their key constraints."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from pitchledger.sources.schemas import MODEL_SCHEMAS
from pitchledger.sources.tables import empty_table

ID_COLUMNS = {table: schema.names[0] for table, schema in MODEL_SCHEMAS.items()}
UNIQUE_KEYS = {
    "competitions": ("competition",),
    "seasons": ("season",),
    "teams": ("team", "competition_id", "season_id"),
    "players": ("player", "team_id"),
    "player_stats": ("player_id",),
    "football_matches": ("match_date", "home_team_id", "away_team_id"),
    "match_results": ("match_id", "team_id"),
}
FOREIGN_KEYS = {
    "competitions": {},
    "seasons": {},
    "teams": {"competition_id": "competitions", "season_id": "seasons"},
    "players": {"team_id": "teams"},
    "player_stats": {"player_id": "players"},
    "football_matches": {
        "home_team_id": "teams",
        "away_team_id": "teams",
        "competition_id": "competitions",
        "season_id": "seasons",
    },
    "match_results": {"match_id": "football_matches", "team_id": "teams"},
}
# Foreign keys only reference earlier levels, so tables in one level can be written concurrently.
LEVELS = (
    ("competitions", "seasons"),
    ("teams",),
    ("players", "football_matches"),
    ("player_stats", "match_results"),
)


class Model:
    """Lazily loaded model tables, accessible as ``model.teams`` or ``model["teams"]``."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = cache(open_table)

    @classmethod
    def of(cls, spark: SparkSession, **tables: DataFrame) -> "Model":
        """Create a model from the given tables, defaulting all others to empty."""
        return cls(lambda name: empty_table(spark, MODEL_SCHEMAS[name])).replacing(
            **tables
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in MODEL_SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def replacing(self, **tables: DataFrame) -> "Model":
        """Return a copy of this model with the given tables replaced."""
        return Model(lambda name: tables[name] if name in tables else self[name])

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name for ``spark.sql``."""
        for name in MODEL_SCHEMAS:
            self[name].createOrReplaceTempView(name)
