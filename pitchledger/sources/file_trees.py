"""Write, list and read many small files on a mounted filesystem directly from Spark tasks.

Spark's file sources visit every file in a single process to plan a scan or commit a write, and on
a mounted filesystem Hadoop may spawn a subprocess for each file and folder it creates. With one
folder per team, that overhead far exceeds the time spent processing the data.
"""

import os
import re
import uuid
from collections.abc import Iterator
from itertools import groupby, islice
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, timestamp_millis
from pyspark.sql.types import StructType

from pitchledger.operators.skew import repartition_by_hash
from pitchledger.runtime import materialize
from pitchledger.sources import paths

SCHEME = "file:"
ROWS_AT_ONCE = 1024
BYTES_AT_ONCE = 8 << 20
BYTES_PER_TASK = 32 << 20
# Number of folder levels (e.g. league, season and team) to repartition for parallel listing.
SPREAD_LEVELS = 3
_ENTRY = "path string, is_folder boolean, length long, changed long"
# Match Spark's encoding of partition values in folder names.
_ESCAPED = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def mounted_path(spark: SparkSession, root: str) -> str | None:
    """Return the local path of ``root`` for tasks, or None if it is not on a mounted filesystem."""
    qualified = paths.qualify_path(spark, root)
    return qualified.removeprefix(SCHEME) if qualified.startswith(SCHEME) else None


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for offset in range(0, len(batch), ROWS_AT_ONCE):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(offset, ROWS_AT_ONCE))
            )


def _partition_folder_name(column: str, value: object) -> str:
    text = _NO_VALUE if value in (None, "") else str(value)
    return f"{column}=" + _ESCAPED.sub(lambda match: f"%{ord(match[0]):02X}", text)


def write_parts(
    chunks: DataFrame,
    local_root: str,
    by: list[str],
    order: str,
    header: Column,
    alone: bool = False,
) -> DataFrame:
    """Write a CSV file per ``by`` partition and ``part``: its ``header``, then each ``text``.

    Files are written atomically under deterministic names, so task retries and reruns are
    idempotent. If ``alone`` is set, partitions that already contain other files are skipped.
    Return the ``by`` values of the skipped partitions.
    """

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (*partition_values, part_index, header), rows in groupby(
            _rows(batches), lambda row: row[:-1]
        ):
            folder, name = (
                Path(local_root, *map(_partition_folder_name, by, partition_values)),
                f"part-{part_index:05d}.csv",
            )
            folder.mkdir(parents=True, exist_ok=True)
            if alone and any(
                existing != name and existing[0] != "."
                for existing in os.listdir(folder)
            ):
                yield pa.record_batch(
                    [pa.array([value], pa.string()) for value in partition_values], by
                )
                continue
            temp_path = folder / f".{uuid.uuid4().hex}"
            with open(temp_path, "w", encoding="utf-8", newline="") as file:
                file.write(f"{header}\n")
                file.writelines(f"{row[-1]}\n" for row in rows)
            temp_path.replace(folder / name)

    os.makedirs(local_root, exist_ok=True)
    sorted_chunks = repartition_by_hash(chunks, *by, "part").sortWithinPartitions(
        *by, "part", order
    )
    output_rows = sorted_chunks.select(
        *(col(name).cast("string") for name in by),
        "part",
        header.alias("header"),
        "text",
    )
    return materialize(
        output_rows.mapInArrow(write_batches, output_rows.select(*by).schema)
    )


def _is_hidden(name: str) -> bool:
    """Return whether Spark's readers ignore a file or folder with this name."""
    return (
        name[0] == "."
        or (name[0] == "_" and "=" not in name)
        or name.endswith("._COPYING_")
    )


def _scan_folder(folder: str, suffix: str, deep: bool) -> Iterator[tuple]:
    with os.scandir(folder) as entries:
        for entry in (entry for entry in entries if not _is_hidden(entry.name)):
            if entry.is_dir() and deep:
                yield from _scan_folder(entry.path, suffix, deep)
            elif entry.is_dir():
                yield entry.path, True, 0, 0
            elif (
                entry.name.endswith(suffix) and entry.is_file() and entry.stat().st_size
            ):
                yield entry.path, False, entry.stat().st_size, entry.stat().st_mtime_ns // 10**6


def _expand_folders(entries: DataFrame, suffix: str, deep: bool) -> DataFrame:
    """Replace each folder entry with its children, recursively if ``deep`` is set."""
    column_names = entries.columns

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expanded_entries = (
            entry
            for path, is_folder, *metadata in _rows(batches)
            for entry in (
                _scan_folder(path, suffix, deep)
                if is_folder
                else [(path, False, *metadata)]
            )
        )
        while batch_rows := list(islice(expanded_entries, ROWS_AT_ONCE)):
            yield pa.record_batch(
                [pa.array(column) for column in zip(*batch_rows)], column_names
            )

    return entries.mapInArrow(expand_batches, _ENTRY)


def find_files(spark: SparkSession, root: str, suffix: str) -> DataFrame:
    """List the ``path``, ``length`` and ``modificationTime`` of non-empty files under ``root``.

    Unless ``root`` is a mounted folder, this uses Spark's binaryFile source, which also returns
    ``content``.
    """
    local_root = mounted_path(spark, root)
    if local_root is None or not os.path.isdir(local_root):
        reader = spark.read.format("binaryFile").options(recursiveFileLookup=True)
        return reader.load(root, pathGlobFilter=f"*{suffix}")
    root_entry = {"path": local_root, "is_folder": True, "length": 0, "changed": 0}
    entries = spark.range(0, 1, 1, 1).select(
        *(lit(root_entry[name]).alias(name) for name in root_entry)
    )
    num_partitions = spark.sparkContext.defaultParallelism
    for _ in range(SPREAD_LEVELS):
        entries = _expand_folders(entries, suffix, deep=False).repartition(
            num_partitions, "path"
        )
    return _expand_folders(entries, suffix, deep=True).select(
        concat(lit(SCHEME), "path").alias("path"),
        "length",
        timestamp_millis("changed").alias("modificationTime"),
    )


def with_content(files: DataFrame) -> DataFrame:
    """Add each file's binary ``content``, repartitioning to limit the bytes read per task."""
    if "content" in files.columns:
        return files

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, buffered_bytes = [], 0
            for files_read, path in enumerate(batch["path"].to_pylist(), 1):
                contents.append(Path(path.removeprefix(SCHEME)).read_bytes())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= BYTES_AT_ONCE or files_read == len(batch):
                    batch_slice = batch[files_read - len(contents) : files_read]
                    yield batch_slice.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    listing = materialize(files)
    (total_bytes,) = listing.agg(F.sum("length")).first()
    num_partitions = max(
        files.sparkSession.sparkContext.defaultParallelism,
        (total_bytes or 0) // BYTES_PER_TASK,
    )
    schema = StructType(list(listing.schema)).add("content", "binary")
    return listing.repartition(num_partitions, "path").mapInArrow(read_contents, schema)
