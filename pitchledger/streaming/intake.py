"""Daily ingestion counts for the scrape feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    count_distinct,
    date_from_unix_date,
    floor,
    lit,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from pitchledger.functions.bit_sets import bit_mask, count_set_bits, word_index
from pitchledger.functions.cells import as_date
from pitchledger.functions.text import cell_text
from pitchledger.plans.scraped import SOURCE_ORDER
from pitchledger.streaming.feed import LiveTable

LINE_BITMAP_COLUMNS = ("lines", "undated_lines", "unscored_lines")
COUNT_COLUMNS = ("rows_received", "lines", "files", "undated_lines", "unscored_lines")
SECONDS_PER_DAY = 86_400


def _encode_line_bits(raw_df: DataFrame) -> DataFrame:
    """Encode each row as one bit in a bitmap word that covers 64 lines of its file."""
    utc_day = floor(unix_seconds("scraped_at") / SECONDS_PER_DAY).cast("int")
    line_mask = bit_mask("line_no")
    missing_date = as_date("match_date").isNull()
    missing_score = cell_text("gf").isNull() | cell_text("ga").isNull()
    return raw_df.select(
        date_from_unix_date(utc_day).alias("scrape_day"),
        "file_id",
        word_index("line_no"),
        lit(1).cast("long").alias("rows_received"),
        line_mask.alias("lines"),
        when(missing_date, line_mask).otherwise(0).alias("undated_lines"),
        when(~missing_date & missing_score, line_mask)
        .otherwise(0)
        .alias("unscored_lines"),
    )


def _merge_bitmaps(marks: DataFrame) -> DataFrame:
    return marks.groupBy("scrape_day", "file_id", "word").agg(
        F.sum("rows_received").alias("rows_received"),
        *(bit_or(name).alias(name) for name in LINE_BITMAP_COLUMNS),
    )


def _aggregate_daily_counts(bitmaps_df: DataFrame) -> DataFrame:
    daily_counts_df = bitmaps_df.groupBy("scrape_day").agg(
        F.sum("rows_received").alias("rows_received"),
        count_distinct("file_id").alias("files"),
        *(count_set_bits(name).alias(name) for name in LINE_BITMAP_COLUMNS),
    )
    return daily_counts_df.select("scrape_day", *COUNT_COLUMNS)


class LiveDailyIntake(LiveTable):
    """Maintains ``daily_counts``: exact row, line and file counts per UTC scrape date.

    Processed lines are tracked in bitmaps. Bitmaps and counts are both sharded by day, so a batch
    recomputes only the affected shards.
    """

    source = "raw_fixtures"
    columns = (*SOURCE_ORDER, "match_date", "gf", "ga")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        empty_df = _encode_line_bits(self.no_rows)
        self.seen = self.sharded("lines_seen", empty_df, by="scrape_day")
        self.days = self.sharded(
            "daily_counts", _aggregate_daily_counts(empty_df), by="scrape_day"
        )

    def _update(self, marks: DataFrame, batch_id: int) -> None:
        affected_shards = self.seen.merge(marks, batch_id, _merge_bitmaps)
        self.days.replace(
            affected_shards, _aggregate_daily_counts(self.seen.read(affected_shards))
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return _encode_line_bits(stream_df).writeStream.foreachBatch(self._update)

    def read(self) -> DataFrame:
        return self.days.read()
