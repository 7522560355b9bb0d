"""Forecasts of match goals and outcomes.

A Poisson regression predicts a team's goals from home advantage and both teams' historical goals
scored and conceded. It is fitted on matches before a cutoff. In both training and forecasting, a
team's strengths are computed from all its results dated before the match in question.

Poisson counts cannot be negative, and a single extreme outlier would overflow the fit. Scores are
therefore clipped to between 0 and ``MAX_GOALS``, and the error report counts the clipped scores.
"""

import math
from collections.abc import Iterator
from datetime import date
from itertools import product

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    floor,
    greatest,
    inline,
    isnotnull,
    lit,
    log,
    struct,
    when,
)

from pitchledger.functions.scoring import (
    MAX_GOALS,
    sum_measures,
    win_draw_probabilities,
)
from pitchledger.plans.played import to_team_appearances
from pitchledger.runtime import checkpoint

DEFAULT_CUTOFF = date(2021, 7, 1)
MATCH_COLUMNS = ("match_id", "match_date", "home_team", "away_team")
# Smoothing strength: every team starts with this many pseudo-matches at the baseline goal rate.
PRIOR_MATCHES = 6
BASELINE_GOALS = 1.4
# The fit is regularized towards these weights, which simply multiply attack and defence.
PRIOR_WEIGHTS = (1.0, 1.0, 0.0, 0.0, 0.0)
OUTCOMES = ("home", "draw", "away")
CALIBRATION_BINS = 10


def _clip_goals(goals_col: str) -> Column:
    goals = col(goals_col)
    return when(goals < 0, 0).when(goals > MAX_GOALS, MAX_GOALS).otherwise(goals)


def _with_strengths(matches: DataFrame) -> DataFrame:
    """Add both teams' attack and defence strengths: log(historical goal rate / baseline)."""
    daily_totals = (
        to_team_appearances(matches)
        .withColumns(
            {name: _clip_goals(name) for name in ("goals_for", "goals_against")}
        )
        .groupBy("team", "match_date")
        .agg(
            count("goals_for").alias("played"),
            *sum_measures("goals_for", "goals_against"),
        )
    )
    team_window = Window.partitionBy("team").orderBy("match_date")

    def sum_preceding(measure: str) -> Column:
        return F.sum(measure).over(team_window) - col(measure)

    def compute_strength(goals_col: str) -> Column:
        normalized_goals = sum_preceding(goals_col) / BASELINE_GOALS
        return log(
            (normalized_goals + PRIOR_MATCHES)
            / (sum_preceding("played") + PRIOR_MATCHES)
        )

    strengths = daily_totals.select(
        "team",
        "match_date",
        compute_strength("goals_for"),
        compute_strength("goals_against"),
    )
    for side in ("home", "away"):
        side_strengths = strengths.toDF(
            f"{side}_team", "match_date", f"{side}_attack", f"{side}_defence"
        )
        matches = matches.join(side_strengths, [f"{side}_team", "match_date"])
    return matches


def _features(side: str) -> list[Column]:
    opponent_side, advantage = ("away", 1.0) if side == "home" else ("home", -1.0)
    names = (
        f"{side}_attack",
        f"{opponent_side}_defence",
        f"{side}_defence",
        f"{opponent_side}_attack",
    )
    return [*map(col, names), when(col("neutral"), 0.0).otherwise(advantage)]


def _training_example(features: list[Column], goals: Column) -> Column:
    return struct(
        array(*features).alias("features"), goals.cast("double").alias("label")
    )


def _prior_examples() -> Iterator[Column]:
    """Yield two pseudo-observations per feature to regularize the fit towards ``PRIOR_WEIGHTS``."""
    for (feature_index, weight), value in product(
        enumerate(PRIOR_WEIGHTS), (-1.0, 1.0)
    ):
        features = [
            lit(value * (i == feature_index)) for i in range(len(PRIOR_WEIGHTS))
        ]
        yield _training_example(
            features, lit(BASELINE_GOALS * math.exp(weight * value))
        )


def _fit(training: DataFrame) -> tuple[float, list[float]]:
    """Fit the intercept and weights on both sides of each match, or on the prior alone if empty."""
    match_examples = [
        _training_example(_features(side), _clip_goals(f"{side}_goals"))
        for side in ("home", "away")
    ]
    prior = training.sparkSession.range(1).select(inline(array(*_prior_examples())))
    examples = training.select(inline(array(*match_examples))).union(prior)
    regression = GeneralizedLinearRegression(family="poisson", tol=1e-3)
    model = regression.fit(examples.withColumn("features", array_to_vector("features")))
    return model.intercept, model.coefficients.toArray().tolist()


def _is_played() -> Column:
    return isnotnull("home_goals")


def forecast_goals(matches: DataFrame, played: DataFrame, cutoff: date) -> DataFrame:
    """Return all matches with their score if played, expected goals and a ``held_out`` flag."""
    scores = played.select("match_id", "home_goals", "away_goals")
    match_scores = checkpoint(
        matches.select(*MATCH_COLUMNS, "neutral").join(scores, "match_id", "left")
    )
    match_features = checkpoint(_with_strengths(match_scores)).withColumn(
        "held_out", col("match_date") >= cutoff
    )
    intercept, weights = _fit(match_features.where(_is_played() & ~col("held_out")))

    def predict_goals(side: str) -> Column:
        terms = (
            weight * value
            for weight, value in zip(weights, _features(side), strict=True)
        )
        return exp(intercept + sum(terms))

    return match_features.withColumns(
        {f"expected_{side}_goals": predict_goals(side) for side in ("home", "away")}
    )


def with_outcome_probabilities(forecasts: DataFrame) -> DataFrame:
    """Add ``p_home``, ``p_draw``, ``p_away`` and the most likely outcome as ``predicted``."""
    means = col("expected_home_goals"), col("expected_away_goals")
    side_probs = {
        "hosts": win_draw_probabilities(*means),
        "guests": win_draw_probabilities(*means[::-1]),
    }
    raw_probs = [col(name) for name in ("hosts.win", "hosts.draw", "guests.win")]
    candidates = [
        struct(col(f"p_{outcome}").alias("p"), lit(outcome).alias("of"))
        for outcome in OUTCOMES
    ]
    return (
        forecasts.withColumns(side_probs)
        .withColumns(
            {
                f"p_{outcome}": prob / sum(raw_probs)
                for outcome, prob in zip(OUTCOMES, raw_probs)
            }
        )
        .withColumn("predicted", greatest(*candidates).of)
        .drop(*side_probs)
    )


def _training_means(forecasts: DataFrame, values: list[Column]) -> list[Column]:
    training = forecasts.where(_is_played() & ~col("held_out"))
    return [
        lit(mean).cast("double") for mean in training.agg(*map(avg, values)).first()
    ]


def _compute_holdout_errors(
    forecasts: DataFrame, metric_name: str, model_loss: Column, baseline_loss: Column
) -> DataFrame:
    is_holdout = col("held_out")
    clipped_flags = [
        _clip_goals(name) != col(name) for name in ("home_goals", "away_goals")
    ]
    return forecasts.where(_is_played()).agg(
        lit(metric_name).alias("measure"),
        count_if(~is_holdout).alias("training_rows"),
        count_if(is_holdout).alias("held_out_rows"),
        sum(map(count_if, clipped_flags)).alias("scores_limited"),
        avg(when(is_holdout, model_loss)).alias("model_error"),
        avg(when(is_holdout, baseline_loss)).alias("baseline_error"),
    )


def evaluate_goal_forecasts(forecasts: DataFrame) -> DataFrame:
    """Compute the holdout Poisson deviance of the forecasts and of a training-mean baseline."""
    goals = [col("home_goals"), col("away_goals")]

    def deviance(means: list[Column]) -> Column:
        return sum(
            when(scored > 0, scored * (log(scored) - log(mean))).otherwise(0)
            - scored
            + mean
            for scored, mean in zip(goals, means, strict=True)
        )

    expected = [col("expected_home_goals"), col("expected_away_goals")]
    baseline = _training_means(forecasts, goals)
    return _compute_holdout_errors(
        forecasts, "poisson_deviance", deviance(expected), deviance(baseline)
    )


def _outcome_indicators() -> list[Column]:
    """Return a boolean indicator for each outcome, in ``OUTCOMES`` order."""
    home = col("home_goals")
    away = col("away_goals")
    return [home > away, home == away, home < away]


def evaluate_outcome_forecasts(forecasts: DataFrame) -> DataFrame:
    """Compute the holdout log loss of the forecasts and of a training-frequency baseline."""
    indicators = _outcome_indicators()

    def log_loss(probs: list[Column]) -> Column:
        return -log(coalesce(*map(when, indicators, probs)))

    model_probs = [col(f"p_{outcome}") for outcome in OUTCOMES]
    baseline_probs = _training_means(
        forecasts, [indicator.cast("int") for indicator in indicators]
    )
    return _compute_holdout_errors(
        forecasts, "log_loss", log_loss(model_probs), log_loss(baseline_probs)
    )


def compute_calibration(forecasts: DataFrame) -> DataFrame:
    """Compare forecast and observed rates on the holdout set, per outcome and probability bin."""
    predictions = [
        struct(
            lit(outcome).alias("outcome"),
            col(f"p_{outcome}").alias("chance"),
            indicator.alias("hit"),
        )
        for outcome, indicator in zip(OUTCOMES, _outcome_indicators(), strict=True)
    ]
    bin_start = floor(col("chance") * CALIBRATION_BINS) / CALIBRATION_BINS
    return (
        forecasts.where(_is_played() & col("held_out"))
        .select(inline(array(*predictions)))
        .groupBy("outcome", bin_start.alias("chance_from"))
        .agg(
            count("*").alias("matches"),
            avg("chance").alias("forecast_rate"),
            avg(col("hit").cast("int")).alias("observed_rate"),
        )
    )
