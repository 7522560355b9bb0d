"""Tests for live tables across micro-batches, late-arriving data and query restarts."""

import os
import time
from itertools import count

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pitchledger.streaming import feed
from pitchledger.streaming.feed import SHARDS_SETTING, start_stream
from pitchledger.streaming.league_table import LiveLeagueTable
from pitchledger.streaming.sharded_table import ShardedTable
from tests.mini_league import make_raw_row
from tests.support import create_arrow_table, assert_rows, settings


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that writes an input file and reruns the table's stream to completion."""
    input_dir, file_ids = tmp_path / "inbox", count()
    input_dir.mkdir()

    def ingest_rows(table, rows):
        pq.write_table(
            create_arrow_table(table.source, rows),
            input_dir / f"{next(file_ids)}.parquet",
        )
        start_stream(table, str(input_dir)).awaitTermination()
        return table.read()

    return ingest_rows


def report(hours, team, opponent, gf, ga):
    fields = {"match_date": "2030-08-10", "comp": "League", "gf": gf, "ga": ga}
    return make_raw_row(hours, hours=hours, team_name=team, opponent=opponent, **fields)


def write_incremental_batches(rows, base_dir, source):
    """Write four Parquet files in three batches, yielding the cumulative rows after each batch."""
    table_dir = base_dir / f"{source}.parquet"
    table_dir.mkdir(parents=True)
    for batch in ([0], [1], [2, 3]):
        for part in batch:
            pq.write_table(
                create_arrow_table(source, rows[part::4]), table_dir / f"{part}.parquet"
            )
        # Backdate each batch's last file so it is at least a year older than any previous file.
        mtime = time.time() - batch[-1] * 365 * 86_400
        os.utime(table_dir / f"{batch[-1]}.parquet", (mtime, mtime))
        yield pq.read_table(table_dir)


def test_standings_apply_corrections_and_ignore_stale_scrapes(spark, tmp_path, deliver):
    table = LiveLeagueTable(spark, str(tmp_path / "live"))

    def ingest_and_get_points(hours, gf, ga):
        standings_df = deliver(table, [report(hours, "Ashby", "Dorn", gf, ga)])
        return [row.points for row in standings_df.collect()]

    assert ingest_and_get_points(10, "2", "1") == [3]
    assert ingest_and_get_points(20, "1", "1") == [1]
    assert ingest_and_get_points(15, "0", "4") == [1]
    assert ingest_and_get_points(30, None, None) == []


def test_merge_rewrites_only_affected_shards_and_is_idempotent(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    def make_batch(*range_args):
        return spark.range(*range_args).withColumn("n", lit(1).cast("long"))

    table = ShardedTable(
        str(tmp_path), "sums", make_batch(0), (col("id") % 2).cast("int")
    )
    table.merge(make_batch(4), 0, sum_by_id)
    even_shard_files = set((tmp_path / "sums" / "shard=0").iterdir())
    for _ in range(2):
        assert table.merge(make_batch(3, 6, 2), 1, sum_by_id) == {1}
        assert_rows(table.read(), [(0, 1), (1, 1), (2, 1), (3, 2), (5, 1)])
    assert set((tmp_path / "sums" / "shard=0").iterdir()) == even_shard_files
    assert [path.name for path in (tmp_path / "staging").iterdir()] == ["sums-1"]


def test_merge_processes_each_batch_once_with_only_affected_groups(spark, tmp_path):
    ids_per_call = []

    def deduplicate(df):
        ids_per_call.append(sorted(row.id for row in df.collect()))
        return df.distinct()

    table = ShardedTable(str(tmp_path), "ids", spark.range(0), lit(0), group=col("id"))
    table.merge(spark.range(4), 0, deduplicate)
    table.merge(spark.range(3, 5), 1, deduplicate)
    assert ids_per_call == [[0, 1, 2, 3], [3, 3, 4]]
    assert_rows(table.read(), [[row_id] for row_id in range(5)])


def test_live_table_keeps_initial_shard_count_after_restart(spark, tmp_path, deliver):
    for num_shards, goals in (("1", "2"), ("64", "1")):
        with settings(spark, {SHARDS_SETTING: num_shards}):
            table = LiveLeagueTable(spark, str(tmp_path / "live"))
        standings_df = deliver(
            table, [report(int(num_shards), "Ashby", "Dorn", goals, "1")]
        )
    assert_rows(standings_df.select("team", "points"), [("Ashby", 1)])


def test_live_table_is_readable_while_query_is_active(spark, tmp_path):
    table = LiveLeagueTable(spark, str(tmp_path / "live"))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    query = start_stream(table, str(input_dir), interval="200 milliseconds")
    try:
        assert_rows(table.read(), [])
        arrow_table = create_arrow_table(
            table.source, [report(0, "Ashby", "Dorn", "2", "1")]
        )
        pq.write_table(arrow_table, tmp_path / "scrape.parquet")
        (tmp_path / "scrape.parquet").rename(input_dir / "scrape.parquet")
        deadline = time.monotonic() + 120
        while table.read().isEmpty() and time.monotonic() < deadline:
            query.processAllAvailable()
        assert_rows(table.read().select("team", "points"), [("Ashby", 3)])
        assert query.isActive
    finally:
        query.stop()
