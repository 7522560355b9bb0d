"""Solving sparse linear systems whose matrix and vectors are DataFrames."""

import math

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, pmod, sequence, xxhash64

from pitchledger.operators.skew import ROWS_PER_TASK
from pitchledger.runtime import IterationCheckpointer, cached, materialize

MAX_ITERATIONS = 2000
_STATE_COLUMNS = ("lanes", "diagonal", "solution", "residual", "direction", "image")


def solve(
    nodes: DataFrame,
    links: DataFrame,
    tolerance: float,
    links_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Solve diagonal * x - sum(weight * x[other]) = target, returning ``node`` and ``solution``.

    ``nodes`` has the columns ``node`` (the id), ``diagonal``, ``target`` and ``degree`` (the link
    count). ``links`` has ``node``, ``other`` and ``weight``, in both directions. The matrix must be
    positive definite. Every absolute residual of the result is at most ``tolerance``.

    Uses the Jacobi-preconditioned conjugate gradient method in the form of Chronopoulos and Gear
    (1989): one join, one aggregation and three global reductions per iteration. The links are
    partitioned once, with high-degree nodes salted into buckets of about ``links_per_task`` links.
    """
    zero = lit(0.0)
    num_salts = floor(col("degree") / links_per_task) + 1
    initial = {
        "solution": zero,
        "residual": col("target") + zero,
        "direction": zero,
        "image": zero,
    }
    state = nodes.withColumns({"lanes": num_salts, **initial}).select(
        "node", *_STATE_COLUMNS
    )
    salted_links = links.join(
        state.select(col("node").alias("other"), "lanes"), "other"
    ).select("node", "other", "weight", pmod(xxhash64("node"), "lanes").alias("lane"))
    checkpointer = IterationCheckpointer()
    prev_energy = math.inf
    alpha = 1.0
    with cached(materialize(salted_links).repartition("other", "lane")) as partitioned:
        for _ in range(MAX_ITERATIONS):
            observation = Observation()
            state = checkpointer.write(
                _with_matrix_product(state, partitioned).observe(
                    observation, *_iteration_aggregates()
                )
            )
            metrics = observation.get
            if (metrics["worst"] or 0) <= tolerance:
                return state.select("node", "solution")
            beta = metrics["energy"] / prev_energy
            alpha = metrics["energy"] / (
                metrics["curvature"] - beta * metrics["energy"] / alpha
            )
            prev_energy = metrics["energy"]
            state = state.withColumns(_step_updates(beta, alpha))
    raise RuntimeError(f"No solution within {tolerance} after {MAX_ITERATIONS} steps.")


def _scaled_residual() -> Column:
    return col("residual") / col("diagonal")


def _with_matrix_product(state: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``product``, the matrix multiplied by the scaled residual."""
    replicated_residuals = state.select(
        col("node").alias("other"),
        explode(sequence(lit(0), col("lanes") - 1)).alias("lane"),
        _scaled_residual().alias("scaled"),
    )
    return (
        links.join(replicated_residuals, ["other", "lane"])
        .select("node", (-col("weight") * col("scaled")).alias("product"))
        .unionByName(
            state.withColumn("product", col("residual")), allowMissingColumns=True
        )
        .groupBy("node")
        .agg(*(F.sum(name).alias(name) for name in (*_STATE_COLUMNS, "product")))
    )


def _iteration_aggregates() -> list[Column]:
    return [
        F.sum(col("residual") * _scaled_residual()).alias("energy"),
        F.sum(col("product") * _scaled_residual()).alias("curvature"),
        F.max(F.abs("residual")).alias("worst"),
    ]


def _step_updates(beta: float, alpha: float) -> dict[str, Column]:
    direction = _scaled_residual() + beta * col("direction")
    direction_product = col("product") + beta * col("image")
    return {
        "solution": col("solution") + alpha * direction,
        "residual": col("residual") - alpha * direction_product,
        "direction": direction,
        "image": direction_product,
    }
