"""Tests comparing the models with reference solutions, and with naive baselines on held-out data."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from stintworks.models import fixed_point, lap_time, pace_effects, podium, strength
from stintworks.models.sector_clusters import FEATURES, sector_clusters
from stintworks.plans import models
from tests.support import (
    assert_same_rows,
    format_duration,
    collect_sorted_rows,
    run_sql,
    stint,
    typed,
    wide_laps,
    write_tables,
)


def fit_reference_strengths(results):
    """Fit maximum-likelihood strengths to all pairwise comparisons, using Newton's method in log space."""
    best_positions = {}
    for result in results:
        if result["abbreviation"] and result["final_position"]:
            key = (result["event_name"], result["abbreviation"])
            best_positions[key] = min(
                result["final_position"], best_positions.get(key, 9999)
            )
    matchups = [
        (a[1], b[1])
        for a, b in itertools.permutations(best_positions, 2)
        if a[0] == b[0] and best_positions[a] < best_positions[b]
    ]
    drivers = sorted({driver for matchup in matchups for driver in matchup})
    wins = np.zeros((len(drivers), len(drivers)))
    np.add.at(wins, tuple(np.searchsorted(drivers, matchups).T), 1)
    matchup_counts = wins + wins.T
    log_strengths = np.zeros(len(drivers))
    for _ in range(30):
        win_probs = 1 / (1 + np.exp(log_strengths - log_strengths[:, None]))
        prior_win_probs = 1 / (1 + np.exp(-log_strengths))
        gradient = (
            wins.sum(1) + 5 - (matchup_counts * win_probs).sum(1) - 10 * prior_win_probs
        )
        variances = matchup_counts * win_probs * win_probs.T
        log_strengths += np.linalg.solve(
            np.diag(variances.sum(1) + 10 * prior_win_probs * (1 - prior_win_probs))
            - variances,
            gradient,
        )
    return list(zip(drivers, matchup_counts.sum(1), wins.sum(1), np.exp(log_strengths)))


def test_strengths_maximise_the_likelihood(spark):
    rng = random.Random(8)
    results = [{"event_name": "Alone", "abbreviation": "ONE", "final_position": 1}]
    for race in range(60):
        # One driver never loses; the others include ties, duplicates, and null codes or positions.
        results.append(
            {"event_name": f"Race {race}", "abbreviation": "ACE", "final_position": 1}
        )
        for skill in rng.choices(range(9), k=5):
            position = rng.choice([None, *range(2 + skill, 7 + skill)])
            driver = f"D{skill}" if skill else None
            results.append(
                {
                    "event_name": f"Race {race}",
                    "abbreviation": driver,
                    "final_position": position,
                }
            )

    ratings = collect_sorted_rows(
        strength.driver_strength_ratings(typed(spark, "race_results", results))
    )
    for actual, expected in zip(ratings, fit_reference_strengths(results), strict=True):
        assert actual[:3] == expected[:3]
        assert actual[3] == pytest.approx(expected[3], rel=0.006)


def test_strengths_match_reference_with_many_drivers(spark):
    results = [
        {"event_name": "Open", "abbreviation": f"D{n}", "final_position": 1 + n}
        for n in range(600)
    ]
    results += [
        {**row, "event_name": "Return", "final_position": 1 + n * 7 % 600}
        for n, row in enumerate(results)
    ]
    ratings = collect_sorted_rows(
        strength.driver_strength_ratings(
            typed(spark, "race_results", results), tolerance=1e-5
        )
    )
    expected = fit_reference_strengths(results)
    assert [row[3] for row in ratings] == pytest.approx(
        [row[3] for row in expected], rel=2e-5
    )


def test_pace_effects_match_closed_form_ridge_regression(spark):
    rng = random.Random(9)
    observations, laps = [], []
    for race in range(25):
        # Drivers switch to the next team every few races, so the driver-team graph is connected.
        lineup = [
            (f"D{n}", f"T{(n + race // 8) // 2}", round(90 + n / 3 + rng.random(), 3))
            for n in range(8)
        ]
        mean_pace = np.mean([pace for _, _, pace in lineup])
        observations += [
            (driver, team, 100 * (pace / mean_pace - 1))
            for driver, team, pace in lineup
        ]
        for driver, team, pace in [*lineup, (None, "T0", 70), ("D0", None, 70)]:
            laps += stint(
                [pace] * 10, event_name=f"Race {race}", driver=driver, team=team
            )
    laps += stint([70] * 9, event_name="Race 0", driver="FEW")

    entities = sorted(
        {("driver", driver) for driver, _, _ in observations}
        | {("team", team) for _, team, _ in observations}
    )
    design_matrix = np.array(
        [[name in row[:2] for _, name in entities] for row in observations], dtype=float
    )
    expected_effects = np.linalg.solve(
        design_matrix.T @ design_matrix + np.eye(len(entities)),
        design_matrix.T @ [gap for _, _, gap in observations],
    )

    fitted = collect_sorted_rows(
        pace_effects.driver_team_pace_effects(wide_laps(spark, laps))
    )
    assert [row[:3] for row in fitted] == [
        (*entity, count) for entity, count in zip(entities, design_matrix.sum(0))
    ]
    assert [row[3] for row in fitted] == pytest.approx(
        100 + expected_effects, abs=0.005
    )


def test_lap_time_model_outperforms_race_mean_baseline(spark, rough_dir):
    sql = """-- uses: clean_laps
        SELECT race_year, event_name, driver, lap_number, lap_time / 1e6,
            avg(lap_time / 1e6) FILTER (lap_number % 5 != 0) OVER (PARTITION BY race_year, event_name)
        FROM clean_laps WHERE lap_number > 1 AND pit_in_time IS NULL AND pit_out_time IS NULL
        QUALIFY lap_number % 5 = 0"""
    held_out = run_sql(rough_dir, sql).fetchall()
    predictions = collect_sorted_rows(
        models.lap_time_model(spark, rough_dir).drop("compound", "tyre_life")
    )
    assert_same_rows([row[:5] for row in predictions], [row[:5] for row in held_out])
    model_mae, baseline_mae = (
        np.mean([abs(row[4] - row[5]) for row in rows])
        for rows in (predictions, held_out)
    )
    assert model_mae <= 0.85 * baseline_mae


def test_held_out_times_do_not_leak_into_predictions(spark):
    def predict(held_out_seconds):
        laps = stint(
            [
                held_out_seconds if lap_number % 5 == 0 else 90 + lap_number / 10
                for lap_number in range(1, 21)
            ]
        )
        laps += stint(
            [held_out_seconds],
            first_lap=5,
            event_name="Unseen",
            driver=None,
            compound=None,
        )
        predictions_df = lap_time.predict_held_out_laps(
            wide_laps(spark, laps), typed(spark, "weather", [])
        )
        return collect_sorted_rows(
            predictions_df, "event_name", "lap_number", "predicted_seconds"
        )

    slow_lap_predictions = predict(170)
    assert_same_rows(slow_lap_predictions, predict(70))
    assert [seconds for _, _, seconds in slow_lap_predictions] == pytest.approx(
        [90.5, 91, 91.5, 92, 91.06], abs=0.05
    )


def test_podium_model_has_lower_brier_score_than_base_rate(spark, data_root):
    sql = """
        SELECT race_year, event_name, abbreviation, min(final_position) <= 3 FROM race_results
        WHERE session_name = 'Race' AND abbreviation IS NOT NULL AND final_position IS NOT NULL GROUP BY ALL"""
    examples = run_sql(f"{data_root}/sf0.1", sql).fetchall()
    latest_season = max(examples)[0]
    base_rate = np.mean([row[3] for row in examples if row[0] < latest_season])

    predictions = collect_sorted_rows(models.podium_model(spark, f"{data_root}/sf0.1"))
    assert_same_rows(
        [row[:4] for row in predictions],
        [row for row in examples if row[0] == latest_season],
    )
    labels, probabilities = np.array([row[3:] for row in predictions]).T
    assert ((probabilities > 0) & (probabilities < 1)).all()
    assert np.mean((labels - probabilities) ** 2) <= 0.95 * np.mean(
        (labels - base_rate) ** 2
    )


def test_podium_probability_is_half_without_training_data(spark):
    scored_df = podium.score_latest_season(
        typed(spark, "race_results", [{"final_position": 1}]), typed(spark, "laps", [])
    )
    assert collect_sorted_rows(scored_df, "podium", "podium_probability") == [
        (True, 0.5)
    ]


@pytest.mark.parametrize(
    ("throttles", "clusters"), [([10] * 8 + [50, 90], 3), ([10, 10, 90], 2), ([10], 1)]
)
def test_cluster_count_is_limited_by_distinct_points(spark, throttles, clusters):
    speed_features = {"sector1_speed_avg": 200.1, "sector1_speed_std_dev": 30}
    laps = [
        {"event_name": f"Race {n}", **speed_features, "sector1_throttle_avg": throttle}
        for n, throttle in enumerate(throttles)
    ]
    assignments = set(
        collect_sorted_rows(
            sector_clusters(wide_laps(spark, laps)), "avg_throttle", "sector_cluster"
        )
    )
    assert sorted(cluster for _, cluster in assignments) == list(range(1, clusters + 1))


def test_all_zero_std_dev_feature_does_not_affect_clusters(spark, tmp_path):
    speeds = {f"E{n}": 100.1 * (1 + n % 3) + n / 7 for n in range(60)}
    splits = {
        "sector1_session_time": format_duration(50),
        "sector2_session_time": format_duration(60),
    }
    laps = [{"event_name": name, **splits} for name in speeds]
    samples = [
        {
            "event_dir": name,
            "session_time": format_duration(second),
            "speed": speed,
            "throttle": 80,
        }
        for name, speed in speeds.items()
        for second in range(7)
    ]
    clustered_df = models.sector_clusters(
        spark, write_tables(tmp_path, laps=laps, telemetry=samples)
    )
    assert dict(collect_sorted_rows(clustered_df, "event_name", "sector_cluster")) == {
        f"E{n}": 1 + n % 3 for n in range(60)
    }


def test_clustering_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr("stintworks.models.sector_clusters.MAX_PASSES", 1)
    constant_features = {"sector1_speed_std_dev": 30, "sector1_throttle_avg": 50}
    laps = [
        {"event_name": f"Race {n}", "sector1_speed_avg": 2.0**n, **constant_features}
        for n in range(12)
    ]
    with pytest.raises(ArithmeticError, match="did not settle"):
        sector_clusters(wide_laps(spark, laps))


def test_fixed_point_solver_raises_when_not_converged(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(fixed_point, "MAX_PASSES", 3)
    initial_df = spark.range(4).selectExpr("id", "0e0 AS estimate")
    with pytest.raises(ArithmeticError, match="did not converge"):
        fixed_point.solve(
            initial_df,
            lambda df: df.selectExpr("*", "1e0 AS step", "1e0 AS error"),
            0.01,
            str(tmp_path),
        )
