"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    greatest,
    lit,
    make_valid_utf8,
    size,
    transform,
    zip_with,
)


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and sanitized ``text`` to avoid column name collisions in operators."""
    return docs_df.select(col("doc_id").cast("long"), sanitize_text().alias("text"))


def unique_column_name(df: DataFrame) -> str:
    """Return a column name that does not already exist in ``df``."""
    return "_" * (1 + max(map(len, df.columns)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of per element inside lambdas."""
    return get(transform(array(value), lambda x: body(x)), 0)


def zip_with_offset(
    array_col: Column, combine: Callable[[Column, Column], Column], offset: int = 1
) -> Column:
    """Apply ``combine`` to each array element and the element ``offset`` positions after it."""
    num_pairs = greatest(size(array_col) - offset, lit(0))
    left = F.slice(array_col, 1, num_pairs)
    right = F.slice(array_col, 1 + offset, num_pairs)
    return zip_with(left, right, lambda x, y: combine(x, y))
