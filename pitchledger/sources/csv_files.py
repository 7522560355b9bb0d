"""Read and write UTF-8 CSV files with headers, preserving values exactly on a round trip."""

import uuid
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyarrow import csv
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    concat_ws,
    element_at,
    floor,
    get,
    lit,
    pmod,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    to_csv,
    transform,
    try_url_decode,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from pitchledger.functions.csv_text import join_fields
from pitchledger.functions.text import folder_label, null_if_empty
from pitchledger.operators.skew import (
    ROWS_PER_TASK,
    repartition_by_range,
    get_shuffle_partitions,
)
from pitchledger.runtime import materialize
from pitchledger.sources import file_trees, paths
from pitchledger.sources.paths import NO_CHECKSUM_FILES

# By default Spark escapes quotes with a backslash, trims whitespace on write, and rewrites line
# breaks inside quoted fields.
DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
RECORDS_PER_FILE = 1_000_000
# Patterns for a path's part-file suffix, and its prefix through the league and season folders.
_PART = r"(?<=\.csv)/part-[^/]*\z"
_LABELS = r"\A(?:.*/)?(?:league|season)=[^/]*/"


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``rows`` as CSV part files with headers, preserving row order."""
    rows.write.mode("overwrite").options(
        **DIALECT, maxRecordsPerFile=RECORDS_PER_FILE
    ).csv(path)


def build_partition_columns(*columns: str) -> Mapping[str, Column]:
    """Build partition columns that give valid folder names for values of any length."""
    return {f"{column}_dir": folder_label(column) for column in columns}


def _overwrite_single_file_partitions(
    df: DataFrame, local_root: str, partition_columns: list[str], part_index: Column
) -> DataFrame | None:
    """Overwrite partitions that neither need nor have a second file; return any remaining rows."""

    def filter_by_partitions(partitions: DataFrame, join_type: str) -> DataFrame:
        keys = partitions.select(struct(*partition_columns).alias("_folder"))
        return df.join(keys, struct(*partition_columns) == col("_folder"), join_type)

    data_columns = df.drop(*partition_columns).columns
    oversized = materialize(
        df.where(part_index != 0).select(*partition_columns).distinct()
    )
    chunks = filter_by_partitions(oversized, "left_anti").select(
        *partition_columns,
        "line_no",
        lit(0).alias("part"),
        to_csv(struct(*data_columns), DIALECT).alias("text"),
    )
    header = to_csv(struct(*map(lit, data_columns)), DIALECT)
    skipped = file_trees.write_parts(
        chunks, local_root, partition_columns, "line_no", header, alone=True
    )
    remaining = oversized.unionByName(skipped)
    return None if remaining.isEmpty() else filter_by_partitions(remaining, "left_semi")


def overwrite_csv_partitions(df: DataFrame, root: str, *by: str) -> None:
    """Overwrite one CSV partition per value of ``by``, with rows sorted by ``line_no``.

    Other partitions are left untouched. Each partition has one file unless it has too many rows
    for one task.
    """
    partition_columns = build_partition_columns(*by)
    part_index = floor(col("line_no") / ROWS_PER_TASK)
    pending_rows = df.withColumns(partition_columns)
    if local_root := file_trees.mounted_path(df.sparkSession, root):
        pending_rows = _overwrite_single_file_partitions(
            pending_rows, local_root, list(partition_columns), part_index
        )
        if pending_rows is None:
            return
    (
        repartition_by_range(pending_rows, *partition_columns, part_index)
        .sortWithinPartitions(*partition_columns, "line_no")
        .write.mode("overwrite")
        .options(**DIALECT, **NO_CHECKSUM_FILES, partitionOverwriteMode="dynamic")
        .partitionBy(*partition_columns)
        .csv(root)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Recursively read all CSV files under ``path`` using ``schema``."""
    reader = spark.read.options(**DIALECT, multiLine=True, recursiveFileLookup=True)
    # With a nullValue that never occurs, unquoted empty fields are null and quoted ones stay empty.
    return reader.schema(schema).csv(path, nullValue=uuid.uuid4().hex)


def read_csv_partitions(
    spark: SparkSession, root: str, schema: StructType
) -> DataFrame:
    """Like ``read_csv``, but optimized for the many files ``overwrite_csv_partitions`` writes."""
    if file_trees.mounted_path(spark, root) is None:
        return read_csv(spark, root, schema)
    columns = schema.names

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert_options = csv.ConvertOptions(
            column_types=dict.fromkeys(columns, pa.string()),
            null_values=[""],
            strings_can_be_null=True,
            quoted_strings_can_be_null=False,
        )
        for batch in batches:
            # Strip each header but keep its newline, which only adds a harmless blank line.
            records = b"".join(
                content[content.index(b"\n") :]
                for content in batch["content"].to_pylist()
            )
            read_options = csv.ReadOptions(
                use_threads=False, block_size=len(records), column_names=columns
            )
            parse_options = csv.ParseOptions(newlines_in_values=True)
            yield from csv.read_csv(
                pa.py_buffer(records), read_options, parse_options, convert_options
            ).to_batches()

    files = file_trees.with_content(file_trees.find_files(spark, root, ".csv"))
    string_schema = StructType([StructField(name, StringType()) for name in columns])
    parsed = files.select("content").mapInArrow(parse_batches, string_schema)
    return parsed.select(*(col(field.name).cast(field.dataType) for field in schema))


def materialize_as_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to ``path`` as CSV and read them back."""
    write_csv(rows, path)
    return read_csv(rows.sparkSession, path, rows.schema)


def write_csv_files(sections: DataFrame, root: str, *by: str) -> None:
    """Overwrite ``root`` with CSV files that have different headers, partitioned on ``by``.

    Each row of ``sections`` holds its file's ``header``, the number of ``parts`` to split that file
    into, and a chunk of ``rows``. Chunks are never split, and each part is sorted by ``section``.
    """
    truncate_writer = (
        sections.select(*by, "section")
        .limit(0)
        .write.mode("overwrite")
        .partitionBy(*by)
    )
    truncate_writer.option("partitionOverwriteMode", "static").csv(root)
    if local_root := file_trees.mounted_path(sections.sparkSession, root):
        chunks = sections.select(
            *by,
            "section",
            pmod(F.hash("section"), "parts").alias("part"),
            join_fields(col("header")).alias("header"),
            concat_ws("\n", transform("rows", join_fields)).alias("text"),
        )
        file_trees.write_parts(chunks, local_root, list(by), "section", col("header"))
    else:
        _append_by_width(sections, root, *by)


def _append_by_width(sections: DataFrame, root: str, *by: str) -> None:
    """Write the output of ``write_csv_files`` with Spark's CSV writer, for any filesystem.

    The writer needs a fixed column count but not the column names. Each header is therefore written
    as the first row of its part file, and one job writes all files with the same column count.
    """
    num_partitions = get_shuffle_partitions(sections)
    salted_hash = F.hash(*by).cast("long") + pmod(F.hash("section"), "parts")
    routing_columns = {
        "task": pmod(salted_hash, lit(num_partitions)).cast("int"),
        "width": size("header"),
    }
    staged = materialize(sections.withColumns(routing_columns), "width")
    for (width,) in staged.select("width").distinct().collect():
        width_group = staged.where(col("width") == width)
        header_rows = width_group.select(
            *by, "task", col("header").alias("cells")
        ).distinct()
        data_rows = width_group.select(
            *by, "task", "section", posexplode("rows").alias("row", "cells")
        )
        (
            header_rows.unionByName(data_rows, allowMissingColumns=True)
            .repartitionById(num_partitions, "task")
            .sortWithinPartitions(*by, asc_nulls_first("section"), "row")
            .select(
                *by,
                *(get("cells", index).alias(f"cell_{index}") for index in range(width)),
            )
            .write.mode("append")
            .options(**DIALECT, **NO_CHECKSUM_FILES, maxRecordsPerFile=0)
            .partitionBy(*by)
            .csv(root, header=False)
        )


def _extract_partition_value(path: Column, name: str) -> Column:
    """Extract and unescape the value of the ``name=value`` partition folder in ``path``."""
    escaped = null_if_empty(regexp_extract(path, rf"(?:\A|/){name}=([^/]*)", 1))
    return try_url_decode(replace(escaped, lit("+"), lit("%2B")))


def list_team_folders(spark: SparkSession, root: str) -> DataFrame:
    """List CSV files under ``root`` with their ``path`` and the columns ``with_csv_text`` needs.

    The layout may be one folder per team or flat, in which case ``folder`` is null. Part files in
    a folder ending in '.csv' use the folder name as their file name. ``league`` and ``season`` come
    from partition folders such as 'season=2024-2025', and are null if those are absent.
    ``scraped_at`` is the file's modification time.
    """
    files = file_trees.find_files(spark, root, ".csv")
    relative_path = substr(
        "path", lit(len(paths.qualify_path(spark, root).rstrip("/")) + 2)
    )
    segments = split(regexp_replace(relative_path, f"{_LABELS}|{_PART}", ""), "/")
    name = element_at(segments, -1)
    return files.select(
        *files.drop("modificationTime").columns,
        *(
            _extract_partition_value(col("path"), column).alias(column)
            for column in ("league", "season")
        ),
        when(size(segments) > 1, segments[0]).alias("folder"),
        coalesce(_extract_partition_value(name, "file_name"), name).alias("file_name"),
        col("modificationTime").alias("scraped_at"),
    )


def with_csv_text(files: DataFrame) -> DataFrame:
    """Add each file's full contents as ``csv_text``, or null if they are not valid UTF-8."""
    text = try_validate_utf8(col("content").cast("string"))
    return (
        file_trees.with_content(files)
        .withColumn("csv_text", text)
        .drop("length", "content")
    )


def read_team_folders(spark: SparkSession, root: str) -> DataFrame:
    """Return all files from ``list_team_folders`` with their CSV text."""
    return with_csv_text(list_team_folders(spark, root))
