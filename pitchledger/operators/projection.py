"""Projection helpers: a predicate pushdown barrier and an Arrow-based Python column mapper."""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

# Values can be entire pages, so limit how many are converted to Python objects at once.
ROWS_PER_BATCH = 64


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown so that later filters do not recompute expensive ``columns``.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference. It cannot do so for a generator's output, so the columns are passed through one.
    """
    other_columns = [name for name in df.columns if name not in columns]
    return df.select(*other_columns, inline(array(struct(*columns))))


def map_column(
    df: DataFrame,
    input_col: str,
    func: Callable[[Any], Any],
    output_col: str,
    output_type: str,
) -> DataFrame:
    """Replace ``input_col`` with ``output_col`` by applying ``func`` in Arrow batches.

    Nulls are passed through without calling ``func``.
    """
    field = StructField(output_col, DataType.fromDDL(output_type))
    arrow_type = to_arrow_type(field.dataType)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_BATCH):
                chunk = batch.slice(start, ROWS_PER_BATCH)
                values = chunk.column(input_col).to_pylist()
                results = [None if value is None else func(value) for value in values]
                yield chunk.drop_columns(input_col).append_column(
                    output_col, pa.array(results, arrow_type)
                )

    return df.mapInArrow(map_batches, StructType([*df.drop(input_col).schema, field]))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
