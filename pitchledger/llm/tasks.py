"""Helpers for running NumPy code inside Spark tasks on slices of bounded size."""

import pickle
from collections.abc import Callable, Iterator
from typing import Generic, TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from pitchledger.llm.columns import sanitize_text
from pitchledger.llm.ragged import iter_batch_slices

Value = TypeVar("Value")

# A slice holds up to this many bytes of text, or a single longer text. Each row also counts a fixed
# overhead, which bounds the number of short texts per slice.
SLICE_BYTES = 3 << 20
ROW_OVERHEAD_BYTES = 512


class BroadcastModel(Generic[Value]):
    """A bounded-size model, broadcast once per executor and deserialized once per worker process.

    The model is serialized with its code, so executors do not need this package installed.
    """

    def __init__(self, spark: SparkSession, value: Value):
        self._sent = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    @property
    def value(self) -> Value:
        cache = self._sent.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["packed"])
        return cache["value"]


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a string or binary column into consecutive row slices of bounded byte size."""
    return iter_batch_slices(
        pc.binary_length(texts).to_numpy() + ROW_OVERHEAD_BYTES, SLICE_BYTES
    )


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches by the byte size of ``column``."""
    for batch in batches:
        for row_slice in iter_text_slices(batch[column]):
            yield batch[row_slice]


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, column: str = "text"
) -> Column:
    """Apply ``func`` to slices of whole texts as an Arrow UDF that returns ``return_type``."""

    @arrow_udf(return_type)
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_text_slices(texts):
                yield func(texts[row_slice])

    # Mark the UDF nondeterministic so Catalyst does not copy it into a filter and run it twice.
    return text_udf.asNondeterministic()(sanitize_text(column))
