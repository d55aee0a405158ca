"""Tests for model accuracy on held-out data and for data leakage."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tests.support import (
    assert_rows_equal,
    complex_feed,
    core,
    plant_feed,
    reading,
    restriction,
    get_sample_dir,
    select,
)
from tests.wind_farms import N_COMPLEXES, peak_hour, write_wind_farms
from windlake.models import queries
from windlake.models.anomalies import score_plant_days
from windlake.models.forecast import forecast_output
from windlake.models.imputation import impute_wind_from_neighbours
from windlake.models.power import predict_output
from windlake.models.risk import predict_curtailment_risk
from windlake.models.weibull import fit_weibull
from windlake.periods import LATEST_MONTH
from windlake.schema import RESTRICTION_REASON, VERIFIED, WIND
from windlake.session import run_in_parallel
from windlake.sources.inputs import InputTables

CUTOFF = pd.Timestamp(LATEST_MONTH)
START = datetime(2026, 1, 1)


@pytest.fixture(scope="module")
def farms(spark, tmp_path_factory):
    return InputTables(spark, write_wind_farms(tmp_path_factory.mktemp("farms")))


@pytest.fixture(params=["made-up farms", "sample"])
def folder(request, farms):
    return get_sample_dir("sf0.01") if request.param == "sample" else farms.folder


def to_pandas(df):
    return df.toArrow().to_pandas()


def slot_timestamp(slot_no):
    return START + timedelta(minutes=30 * slot_no)


def replace_where(df, column, condition, value):
    return df.withColumn(column, when(expr(condition), value).otherwise(col(column)))


def assert_same_rows(actual, expected):
    """Assert that two pandas DataFrames match on the columns of `expected`, ignoring row order."""
    columns = list(expected.columns)
    actual, expected = (
        pdf[columns].sort_values(columns, ignore_index=True)
        for pdf in (actual, expected)
    )
    assert len(expected) > 0
    pd.testing.assert_frame_equal(actual, expected, check_dtype=False, rtol=1e-9)


def mean_absolute_error(predicted, actual):
    return (predicted - actual).abs().mean()


def fit_weibull_by_bisection(speeds):
    scaled = speeds / speeds.max()
    low = 1e-3
    high = 1e9
    for _ in range(80):
        shape = np.sqrt(low * high)
        powers = scaled**shape
        residual = (
            np.average(np.log(scaled), weights=powers)
            - 1 / shape
            - np.log(scaled).mean()
        )
        low, high = (low, shape) if residual > 0 else (shape, high)
    return (
        len(speeds),
        speeds.mean(),
        shape,
        speeds.max() * powers.mean() ** (1 / shape),
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.weibull_wind_fit,
        queries.learned_power_curve,
        queries.curtailment_risk_model,
        queries.generation_forecast,
        queries.impute_invalid_wind,
        queries.wind_profile_clusters,
        queries.abnormal_plant_days,
    ],
)
def test_models_handle_messy_and_empty_tables(spark, query, messy_folder, empty_folder):
    messy_result, empty_result = run_in_parallel(
        spark,
        lambda: to_pandas(query(spark, messy_folder)),
        lambda: to_pandas(query(spark, empty_folder)),
    )
    assert np.isfinite(messy_result.iloc[:, -1]).all()
    assert empty_result.empty


def test_weibull_fit_converges_on_typical_and_extreme_wind_speeds(spark):
    rng = np.random.default_rng(0)
    included_speeds = {
        1: 8 * rng.weibull(2.0, 500),
        2: np.minimum(rng.weibull(0.4, 300), 40),
        3: np.array([39.0] + [40.0] * 999),
        4: np.array([40.0] + [0.5] * 999),
        5: np.array([1e-9] * 15 + [40.0] * 15),
    }
    excluded_speeds = {
        1: [0.0, 41.0, float("nan"), None],
        6: range(1, 30),
        7: [5.0, 5.9] * 20,
    }
    rows = [
        reading(plant, slot_timestamp(slot_no), wind=wind)
        for plant, speeds in [*included_speeds.items(), *excluded_speeds.items()]
        for slot_no, wind in enumerate(speeds)
    ]
    fits = {
        row.core: row[1:]
        for row in fit_weibull(plant_feed(spark, *rows, rows[0])).collect()
    }
    assert fits == {
        core(plant): pytest.approx(fit_weibull_by_bisection(speeds), rel=1e-8)
        for plant, speeds in included_speeds.items()
    }


def test_power_curve_halves_mae_of_mean_baseline(spark, folder):
    readings = select(
        folder,
        """SELECT core, din_instante, val_ventoverificado, val_geracaoverificada, restricted
        FROM valid_rows
        WHERE val_ventoverificado BETWEEN 0 AND 40 AND val_geracaoverificada IS NOT NULL""",
    )
    training = readings[
        (readings.din_instante < CUTOFF) & ~readings.restricted
    ].groupby("core")[VERIFIED]
    result = to_pandas(queries.learned_power_curve(spark, folder))
    has_enough_history = readings.core.map(training.size()) >= 48
    assert_same_rows(
        result, readings[(readings.din_instante >= CUTOFF) & has_enough_history]
    )
    assert (result.predicted_mw >= 0).all()
    unrestricted = result[~result.restricted]
    baseline_mae = mean_absolute_error(
        unrestricted.core.map(training.mean()), unrestricted[VERIFIED]
    )
    assert (
        mean_absolute_error(unrestricted.predicted_mw, unrestricted[VERIFIED])
        <= baseline_mae / 2
    )


def test_power_curve_ignores_output_after_cutoff(farms):
    perturbed_df = replace_where(
        farms.plants, VERIFIED, "month(din_instante) = 3", col(VERIFIED) + 50
    )
    before, after = (
        to_pandas(
            predict_output(plants_df, farms.complexes, LATEST_MONTH).drop(VERIFIED)
        )
        for plants_df in (farms.plants, perturbed_df)
    )
    assert_same_rows(after, before)


def test_curtailment_risk_meets_auc_threshold(spark, folder):
    result = to_pandas(queries.curtailment_risk_model(spark, folder))
    expected = select(
        folder,
        """SELECT name_key, slot, count(cod_razaorestricao) > 0 AS curtailed FROM raw_complexes
        WHERE name_key IS NOT NULL AND slot >= '2026-03-01' GROUP BY ALL""",
    )
    assert_same_rows(result, expected)
    assert result.risk.between(0, 1).all()
    n_positives = result.curtailed.sum()
    n_negatives = (~result.curtailed).sum()
    roc_auc = (
        result.risk.rank()[result.curtailed].mean() - (n_positives + 1) / 2
    ) / n_negatives
    assert roc_auc >= 0.75


def test_curtailment_risk_ignores_same_day_restrictions(farms):
    perturbed_df = replace_where(
        farms.complexes, RESTRICTION_REASON, "din_instante >= '2026-03-02'", "ENE"
    )
    before, after = (
        to_pandas(
            predict_curtailment_risk(complexes_df, LATEST_MONTH)
            .where("day(slot) <= 2")
            .drop("curtailed")
        )
        for complexes_df in (farms.complexes, perturbed_df)
    )
    assert_same_rows(after, before)


def test_forecast_beats_persistence_baseline(spark, folder):
    result = to_pandas(queries.generation_forecast(spark, folder))
    expected = select(
        folder,
        """WITH plants AS (
            SELECT projeto, ceg, slot, avg(val_geracaoverificada) AS mw FROM portfolio GROUP BY ALL
        ), projects AS (SELECT projeto, slot, sum(mw) AS mw FROM plants GROUP BY ALL)
        SELECT a.projeto, a.slot, a.mw AS actual_mw, b.mw AS baseline_mw
        FROM projects a JOIN projects b
            ON a.projeto = b.projeto AND a.slot = b.slot + INTERVAL 6 HOUR
        WHERE a.slot >= '2026-03-01'""",
    )
    assert_same_rows(result, expected)
    squared_errors = (
        result[["forecast_mw", "baseline_mw"]].sub(result.actual_mw, axis=0) ** 2
    )
    assert squared_errors.forecast_mw.mean() < 0.8 * squared_errors.baseline_mw.mean()


def test_forecast_diverges_from_persistence_as_training_history_grows(farms):
    def compute_baseline_deviation(cutoff):
        forecasts_df = forecast_output(farms.plants, farms.registry, cutoff)
        pdf = to_pandas(forecasts_df.where("month(slot) = 3"))
        return mean_absolute_error(pdf.forecast_mw, pdf.baseline_mw.clip(lower=0))

    no_history, three_days, one_month = map(
        compute_baseline_deviation, [date(2026, 1, 1), date(2026, 2, 1), LATEST_MONTH]
    )
    assert 0 == no_history < three_days < one_month


def test_forecast_ignores_readings_within_six_hour_horizon(farms):
    condition = "din_instante >= '2026-03-01 12:00:00'"
    perturbed_df = replace_where(farms.plants, VERIFIED, condition, col(VERIFIED) + 50)
    before, after = (
        forecast_output(plants_df, farms.registry, LATEST_MONTH).drop("actual_mw")
        for plants_df in (farms.plants, perturbed_df)
    )
    unaffected_filter = "slot < '2026-03-01 18:00:00'"
    assert_same_rows(
        to_pandas(after.where(unaffected_filter)),
        to_pandas(before.where(unaffected_filter)),
    )


def test_wind_imputation_halves_mae_of_mean_baseline(spark, folder):
    plant_slots = select(
        folder,
        """WITH cells AS (
            SELECT name_key, core, slot, max(val_ventoverificado) FILTER (
                flg_dadoventoinvalido = 0 AND val_ventoverificado BETWEEN 0 AND 40) AS observed_wind
            FROM raw_plants WHERE name_key <> '' AND core IS NOT NULL GROUP BY ALL
        )
        SELECT * FROM cells c SEMI JOIN cells peer ON c.name_key = peer.name_key
            AND c.slot = peer.slot AND c.core <> peer.core AND peer.observed_wind IS NOT NULL""",
    )
    training = (
        plant_slots[plant_slots.slot < CUTOFF]
        .groupby(["name_key", "core"])
        .observed_wind
    )
    means = training.mean()[training.count() >= 48].rename("mean_wind").reset_index()
    result = to_pandas(queries.impute_invalid_wind(spark, folder))
    assert_same_rows(
        result,
        plant_slots[plant_slots.slot >= CUTOFF].merge(means[["name_key", "core"]]),
    )
    assert result.predicted_wind.between(0, 40).all()
    result = result.merge(means)
    baseline_mae = mean_absolute_error(result.mean_wind, result.observed_wind)
    assert (
        mean_absolute_error(result.predicted_wind, result.observed_wind)
        <= baseline_mae / 2
    )


def test_wind_imputation_ignores_target_plant_readings_after_cutoff(farms):
    before = to_pandas(
        impute_wind_from_neighbours(farms.plants, LATEST_MONTH).drop("observed_wind")
    )
    plant = before.core.min()
    condition = f"contains(ceg, '{plant}') AND month(din_instante) = 3"
    perturbed_df = replace_where(farms.plants, WIND, condition, 33.3)
    after = to_pandas(impute_wind_from_neighbours(perturbed_df, LATEST_MONTH))
    assert_same_rows(after[after.core == plant], before[before.core == plant])


def test_clusters_converge_and_halve_sum_of_squares(spark, folder):
    hourly = select(
        folder,
        """SELECT name_key, hour(din_instante) AS hour, avg(val_ventoverificado) AS wind,
            count(*) AS n_rows
        FROM valid_rows
        WHERE name_key <> '' AND val_ventoverificado > 0 AND val_ventoverificado <= 40
        GROUP BY ALL""",
    )
    speeds = hourly.pivot(index="name_key", columns="hour", values="wind").dropna()
    profiles = speeds.div(speeds.mean(axis=1), axis=0)
    result = (
        to_pandas(queries.wind_profile_clusters(spark, folder))
        .set_index("name_key")
        .sort_index()
    )
    assert (
        result.n_rows.to_dict()
        == hourly.groupby("name_key").n_rows.sum()[speeds.index].to_dict()
    )

    centroids = profiles.groupby(result.cluster_id).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    np.testing.assert_allclose(result.distance, distances.min(axis=1), atol=1e-12)
    assert (result.distance**2).sum() <= (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum() / 2


def test_cluster_ids_are_ordered_by_peak_hour(spark, farms):
    clusters_df = queries.wind_profile_clusters(spark, farms.folder).select(
        "name_key", "cluster_id"
    )
    assert_rows_equal(
        clusters_df, [(f"FARM{n}", peak_hour(n) // 6) for n in range(N_COMPLEXES)]
    )


def test_only_unexplained_shortfalls_are_flagged_as_faults(spark):
    rng = np.random.default_rng(1)
    outage_day = 3
    derating_day = 7
    curtailed_day = 11
    stuck_sensor_day = 15
    calm_day = 19
    readings, restrictions = [], []
    for slot_no in range(30 * 48):
        day = slot_no // 48 + 1
        timestamp = slot_timestamp(slot_no)
        wind = rng.uniform(0, 2) if day == calm_day else rng.uniform(4, 13)
        output = 30 * min(wind / 12, 1) ** 3 * rng.normal(1, 0.03)
        output *= {outage_day: slot_no % 2, derating_day: 0.6, curtailed_day: 0.2}.get(
            day, 1
        )
        reported_wind = 12.5 if day == stuck_sensor_day else wind
        readings.append(reading(1, timestamp, wind=reported_wind, verified=output))
        if day == curtailed_day:
            restrictions.append(restriction(timestamp))
    readings += [
        reading(1, START, verified=invalid_value)
        for invalid_value in (None, float("nan"), float("inf"))
    ]

    scores_df = score_plant_days(
        plant_feed(spark, *readings), complex_feed(spark, *restrictions)
    )
    findings = {row.reading_date.day: row.finding for row in scores_df.collect()}
    assert findings == dict.fromkeys(range(1, 31), "normal") | {
        outage_day: "outage",
        derating_day: "derating",
        curtailed_day: "restricted",
        stuck_sensor_day: "unusable_readings",
        calm_day: "calm",
    }


def test_detects_faults_spanning_most_or_all_days(spark):
    # Plant -> (faulty days out of 30, fraction of output remaining, whether an estimate exists).
    faults = {
        1: (18, 0.0, False),
        2: (30, 0.0, True),
        3: (30, 0.0, False),
        4: (24, 0.6, False),
        5: (30, 0.6, True),
        6: (29, 0.0, False),
        7: (0, 1.0, True),
    }
    rng = np.random.default_rng(2)
    readings = [reading(8, START)]
    for plant, (n_days, output_ratio, has_estimate) in faults.items():
        for slot_no in range(30 * 48):
            wind = rng.uniform(4, 13)
            potential_mw = 30 * min(wind / 12, 1) ** 3
            output = (
                potential_mw
                * rng.normal(1, 0.03)
                * (output_ratio if slot_no < n_days * 48 else 1)
            )
            measures = {
                "estimated": potential_mw if has_estimate else None,
                "verified": output,
            }
            readings.append(
                reading(plant, slot_timestamp(slot_no), wind=wind, **measures)
            )

    scores_df = score_plant_days(plant_feed(spark, *readings), complex_feed(spark))
    expected = [
        (
            core(plant),
            day,
            "normal" if day > n_days else "derating" if output_ratio else "outage",
        )
        for plant, (n_days, output_ratio, _) in faults.items()
        for day in range(1, 31)
    ]
    findings_df = scores_df.select("core", F.day("reading_date"), "finding")
    assert_rows_equal(findings_df, [*expected, (core(8), 1, "calm")])
