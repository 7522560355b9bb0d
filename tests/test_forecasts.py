"""Test that forecasts beat their baselines on held-out rows and do not leak future data."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from pathlib import Path
from statistics import fmean

import pytest
from pyspark.sql.functions import col, lit, when

from pitchledger.jobs import modelling
from pitchledger.jobs.shared_sql import PLAYED
from pitchledger.plans import match_forecasts, player_forecasts
from pitchledger.plans.match_forecasts import DEFAULT_CUTOFF
from pitchledger.plans.played import get_matches_with_team_names, get_played_matches
from pitchledger.sources.model_store import read_model
from tests.support import assert_rows, sql_connection, read_stored_rows


@pytest.fixture(scope="module")
def scores(sample_dir):
    """Return the sample scores by match ID, split into training and held-out sets."""
    with sql_connection(sample_dir) as duck:
        query = f"WITH {PLAYED} SELECT match_id, match_date, home_goals, away_goals FROM played"
        matches = duck.sql(query).fetchall()
    training = {
        match_id: score for match_id, day, *score in matches if day < DEFAULT_CUTOFF
    }
    return training, {
        match_id: score for match_id, day, *score in matches if day >= DEFAULT_CUTOFF
    }


def assert_reported_errors(output_dir, model_error, baseline_error):
    (table_path,) = Path(output_dir).iterdir()
    (report,) = read_stored_rows(output_dir, table_path.stem)
    reported_errors = report["model_error"], report["baseline_error"]
    assert reported_errors == pytest.approx((model_error, baseline_error))


def test_outcome_forecasts_beat_class_frequency_baseline(
    spark, sample_dir, scores, tmp_path
):
    def get_outcome(home, away):
        return "home" if home > away else "draw" if home == away else "away"

    training, held_out = scores
    rows = modelling.predict_match_outcome(spark, sample_dir, str(tmp_path)).collect()
    forecasts = {row.match_id: row for row in rows}
    class_counts = Counter(get_outcome(*score) for score in training.values())
    labels = {match_id: get_outcome(*score) for match_id, score in held_out.items()}
    loss = -fmean(
        math.log(forecasts[match_id][f"p_{label}"])
        for match_id, label in labels.items()
    )
    baseline = -fmean(
        math.log(class_counts[label] / len(training)) for label in labels.values()
    )
    assert loss < 0.97 * baseline
    assert_reported_errors(tmp_path, loss, baseline)


def test_calibration_groups_held_out_forecasts_by_probability_bin(
    spark, data_dir, duck
):
    query = f"WITH {PLAYED} SELECT match_id, sign(home_goals - away_goals) FROM played"
    margin_signs = dict(duck.sql(query).fetchall())
    bins = defaultdict(list)
    for row in modelling.predict_match_outcome(spark, data_dir).collect():
        for outcome, sign in (("home", 1), ("draw", 0), ("away", -1)):
            if row.match_id in margin_signs:
                probability = row[f"p_{outcome}"]
                occurred = margin_signs[row.match_id] == sign
                bins[outcome, math.floor(probability * 10) / 10].append(
                    (probability, occurred)
                )
    expected = [
        (*key, len(samples), *map(fmean, zip(*samples)))
        for key, samples in bins.items()
    ]
    assert_rows(modelling.forecast_calibration(spark, data_dir), expected)


def test_goal_forecasts_beat_training_mean_baseline(
    spark, sample_dir, scores, tmp_path
):
    training, held_out = scores

    def compute_poisson_deviance(predict):
        pairs = [
            pair
            for match, score in held_out.items()
            for pair in zip(score, predict(match))
        ]
        return 2 * fmean(n * math.log((n or 1) / mean) - n + mean for n, mean in pairs)

    rows = modelling.predict_match_goals(spark, sample_dir, str(tmp_path)).collect()
    forecasts = {row.match_id: row[-2:] for row in rows}
    means = [fmean(side) for side in zip(*training.values())]
    error = compute_poisson_deviance(forecasts.get)
    baseline = compute_poisson_deviance(lambda _: means)
    assert error < 0.95 * baseline
    assert_reported_errors(tmp_path, error, baseline)


def test_player_forecasts_beat_global_rate_baseline(spark, sample_dir, tmp_path):
    rows = modelling.predict_player_goals(spark, sample_dir, str(tmp_path)).collect()
    with sql_connection(sample_dir) as duck:
        [(rate,)] = duck.sql("""
            SELECT sum(goals) / sum(matches_played)
            FROM player_stats JOIN players USING (player_id) JOIN teams USING (team_id)
            JOIN seasons USING (season_id) WHERE season < (SELECT max(season) FROM seasons)
        """).fetchall()
    error = math.sqrt(fmean((row.predicted_goals - row.goals) ** 2 for row in rows))
    baseline = math.sqrt(
        fmean((rate * row.matches_played - row.goals) ** 2 for row in rows)
    )
    assert error < 0.85 * baseline
    assert_reported_errors(tmp_path, error, baseline)


def test_goal_forecasts_do_not_leak_same_day_or_future_scores(spark, sample_dir):
    model = read_model(spark, sample_dir)
    day = date(2021, 9, 18)
    played_df = get_played_matches(model)
    inflated_goals = when(col("match_date") >= day, 9).otherwise(col("home_goals"))

    def get_forecasts(scores_df):
        df = match_forecasts.forecast_goals(
            get_matches_with_team_names(model), scores_df, DEFAULT_CUTOFF
        )
        held_out_df = df.where(col("held_out") & (col("match_date") <= day))
        return held_out_df.select(
            "match_id", "match_date", "expected_home_goals", "expected_away_goals"
        )

    expected = get_forecasts(played_df).collect()
    assert day in {row.match_date for row in expected}
    assert_rows(
        get_forecasts(played_df.withColumn("home_goals", inflated_goals)), expected
    )


def test_out_of_range_scores_produce_finite_forecasts(spark, awkward_dir):
    model = read_model(spark, awkward_dir)
    corrupted_df = get_played_matches(model).replace(
        {5: 2**31 - 1, 2: -(2**31)}, subset="home_goals"
    )
    forecasts_df = match_forecasts.forecast_goals(
        get_matches_with_team_names(model), corrupted_df, DEFAULT_CUTOFF
    )
    rows = forecasts_df.collect()
    assert rows and all(0 < row.expected_home_goals < math.inf for row in rows)
    outlier_count = corrupted_df.where("home_goals NOT BETWEEN 0 AND 30").count()
    assert (
        match_forecasts.evaluate_goal_forecasts(forecasts_df).first().scores_limited
        == outlier_count
        > 0
    )


def forecast_upcoming_matches(spark, results, team_pairs):
    """Return expected goals for each team pair on the cutoff date, trained on `results`."""
    rows = [*results, *((DEFAULT_CUTOFF, *pair, None, None) for pair in team_pairs)]
    schema = (
        "match_id long, match_date date, home_team string, away_team string, home_goals int, "
        "away_goals int"
    )
    matches_df = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)], schema
    )
    named_matches_df = matches_df.withColumn("neutral", lit(False))
    forecasts_df = match_forecasts.forecast_goals(
        named_matches_df, matches_df.dropna(), DEFAULT_CUTOFF
    )
    return [
        row[-2:] for row in forecasts_df.where("held_out").orderBy("match_id").collect()
    ]


def test_learns_home_advantage_from_twenty_matches(spark):
    results = [(date(2021, 1, 1), f"Host {i}", f"Guest {i}", 4, 1) for i in range(20)]
    assert forecast_upcoming_matches(spark, results, [("New", "Newer")]) == [
        pytest.approx((4, 1), abs=0.5)
    ]
    assert forecast_upcoming_matches(spark, [], [("New", "Newer")]) == [
        pytest.approx((1.4, 1.4))
    ]


def test_four_year_old_result_affects_forecast(spark):
    old_result = (DEFAULT_CUTOFF - timedelta(4 * 365), "Strong", "Weak", 9, 0)
    strong, unknown = forecast_upcoming_matches(
        spark, [old_result], [("Strong", "New"), ("Unknown", "Newer")]
    )
    assert strong[0] > 1.5 * unknown[0]


def test_player_forecasts_do_not_leak_current_season_goals(spark, awkward_dir):
    def get_forecasts(model):
        return player_forecasts.forecast_player_goals(model).select(
            "player_id", "predicted_goals"
        )

    model = read_model(spark, awkward_dir)
    expected = get_forecasts(model).collect()
    inflated_goals = when(col("player_id").isin(*dict(expected)), 99).otherwise(
        col("goals")
    )
    assert expected and all(0 <= row.predicted_goals < math.inf for row in expected)
    modified_model = model.replacing(
        player_stats=model.player_stats.withColumn("goals", inflated_goals)
    )
    assert_rows(get_forecasts(modified_model), expected)


def test_every_upcoming_match_has_valid_probabilities(spark, data_dir, duck):
    rows = modelling.predict_match_outcome(spark, data_dir).collect()
    upcoming_matches = duck.sql(f"""
        WITH {PLAYED} SELECT match_id, match_date, home_team, away_team
        FROM named_matches WHERE match_date >= '{DEFAULT_CUTOFF}'
    """)
    assert sorted(row[:4] for row in rows) == sorted(upcoming_matches.fetchall())
    for row in rows:
        probabilities = row.p_home, row.p_draw, row.p_away
        assert min(probabilities) > 0 and sum(probabilities) == pytest.approx(1)
        assert row[f"p_{row.predicted}"] == max(probabilities)


def test_player_forecasts_are_empty_for_empty_input(spark, empty_dir):
    assert modelling.predict_player_goals(spark, empty_dir).isEmpty()
