"""Detect days when a plant underperformed for its wind speed and no restriction explains it.

Each plant's power curve, fitted with standstills excluded, gives the expected energy for a day's
unrestricted readings. The ratio of actual to expected energy is compared with that of the plant's
best days, so a fault is detected even if it lasts most of the period. If those days also fall well
short of the grid operator's estimate, the plant has no healthy baseline and the estimate is used
instead of the curve.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    last,
    lit,
    median,
    percentile,
    sequence,
    struct,
    try_divide,
    when,
)

from windlake.functions.instants import truncate_to_day, slot_number
from windlake.functions.measures import is_finite, is_plausible_wind, total_energy_mwh
from windlake.models.power import evaluate_power_curve, fit_power_curves
from windlake.operators.joining import RESTRICTED, flag_restricted_readings
from windlake.operators.timeline import slot_no
from windlake.quality.readings import find_stuck_sensor_runs
from windlake.schema import (
    CORE_CODE,
    READING_DATE,
    ESTIMATED,
    INSTANT,
    SLOT_NO,
    VERIFIED,
    WIND,
)
from windlake.sources.scratch import materialize

# A day is `calm` unless its expected energy exceeds this many full-load hours.
MIN_FULL_LOAD_HOURS = 1.0

# A plant is at a standstill while its output is below this fraction of the expected output.
STANDSTILL_RATIO = 0.1

# Wind speed range, in m/s, in which any working turbine generates power.
OPERATING_WIND_RANGE = (5.0, 20.0)

# A day is healthy if it reaches this fraction of the plant's best yield. A plant is healthy if its
# best days reach this fraction of the estimate.
HEALTHY_RATIO = 0.8

_BEST_DAYS_QUANTILE = 0.9

# A day with no output and at least this many readings in the operating wind range is flagged even
# without a power curve.
_MIN_ZERO_OUTPUT_READINGS = 6

# Scales the median absolute difference between successive days to a standard deviation.
_DIFF_TO_SIGMA = 1.4826 / 2**0.5

# Lower bound on relative sigma, so that very stable plants are not flagged for minor deviations.
_MIN_SIGMA = 0.03


def score_plant_days(
    plants: DataFrame, complexes: DataFrame, threshold: float = 3.5
) -> DataFrame:
    """Return one row per plant and day with valid readings, flagging `abnormal` days.

    `score` is the shortfall in robust standard deviations, and is abnormal at or above `threshold`.
    `finding` is then `outage` if standstills explain most of the missing energy, else `derating`.
    Other days are `normal`, or unscored with a reason: `restricted`, `unusable_readings` (no
    reading has both plausible, non-stuck wind and a metered output) or `calm`. `basis` is the
    source of `expected_mwh`: the plant's `curve` or the `estimate`. Energy totals cover only the
    `n_usable` readings.
    """
    readings = flag_restricted_readings(plants, complexes)
    columns = [CORE_CODE, INSTANT, WIND, ESTIMATED, VERIFIED, RESTRICTED]
    readings = _with_usable_flag(materialize(readings.select(columns), "valid"))
    training_df = readings.filter(
        col("usable") & ~(_is_operating_wind() & (col(VERIFIED) <= 0))
    )
    daily_df = _with_baseline_stats(
        _aggregate_daily_energy(
            readings, materialize(fit_power_curves(training_df), "curves")
        )
    )

    ratio = col("yield_ratio")
    baseline_ratio = col("usual_ratio")
    is_abnormal = col("is_dead") | coalesce(col("score") >= threshold, lit(False))
    missing_mwh = coalesce(
        when(is_abnormal, (baseline_ratio - ratio) * col("expected.mwh")), lit(0.0)
    )
    finding = (
        when(col("n_free") == 0, "restricted")
        .when(col("n_usable") == 0, "unusable_readings")
        .when(
            is_abnormal & (col("expected.standstill_mwh") >= missing_mwh / 2), "outage"
        )
        .when(is_abnormal, "derating")
        .when(ratio.isNull(), "calm")
        .otherwise("normal")
    )
    return daily_df.withColumn(
        "score", try_divide(baseline_ratio - ratio, "sigma")
    ).select(
        CORE_CODE,
        READING_DATE,
        "n_rows",
        "n_usable",
        "verified_mwh",
        col("expected.mwh").alias("expected_mwh"),
        "basis",
        "yield_ratio",
        "usual_ratio",
        "score",
        is_abnormal.alias("abnormal"),
        finding.alias("finding"),
        missing_mwh.alias("missing_mwh"),
    )


def _with_usable_flag(readings: DataFrame) -> DataFrame:
    """Flag unrestricted readings with plausible wind and finite output as `usable`.

    Readings from a stuck sensor are not usable, as they can make a healthy plant look derated.
    """
    is_valid = ~col(RESTRICTED) & is_plausible_wind(WIND) & is_finite(VERIFIED)
    slots = sequence(slot_number("started_at"), slot_number("ended_at") - 1)
    stuck_slots_df = find_stuck_sensor_runs(readings).select(
        CORE_CODE, explode(slots).alias(SLOT_NO), "n_slots"
    )
    stuck_slots_df = materialize(stuck_slots_df, "stuck-slots")
    is_usable = coalesce(is_valid & isnull("n_slots"), lit(False)).alias("usable")
    joined_df = readings.select("*", slot_no()).join(
        stuck_slots_df, [SLOT_NO, CORE_CODE], "left"
    )
    return joined_df.select(*readings.columns, is_usable)


def _aggregate_daily_energy(readings: DataFrame, curves: DataFrame) -> DataFrame:
    is_usable = col("usable")
    in_operating_range = is_usable & _is_operating_wind()

    def aggregate_expected_energy(col_name: str) -> Column:
        expected_mw = when(is_usable & is_finite(col_name), col(col_name))
        standstill_mw = when(
            col(VERIFIED) < expected_mw * STANDSTILL_RATIO, expected_mw
        )
        return struct(
            total_energy_mwh(expected_mw).alias("mwh"),
            total_energy_mwh(standstill_mw).alias("standstill_mwh"),
            F.max(expected_mw).alias("peak_mw"),
        )

    has_no_output = F.max(when(is_usable, col(VERIFIED))) <= 0
    return (
        readings.join(curves, CORE_CODE, "left")
        .withColumn("curve_mw", when(is_usable, evaluate_power_curve()))
        .groupBy(CORE_CODE, truncate_to_day(INSTANT).alias(READING_DATE))
        .agg(
            count("*").alias("n_rows"),
            count_if(~col(RESTRICTED)).alias("n_free"),
            count_if(is_usable).alias("n_usable"),
            total_energy_mwh(when(is_usable, col(VERIFIED))).alias("verified_mwh"),
            aggregate_expected_energy("curve_mw").alias("curve"),
            aggregate_expected_energy(ESTIMATED).alias("estimate"),
            (
                (count_if(in_operating_range) >= _MIN_ZERO_OUTPUT_READINGS)
                & has_no_output
            ).alias("is_dead"),
        )
    )


def _with_baseline_stats(daily_df: DataFrame) -> DataFrame:
    """Add each plant's `basis`, `usual_ratio` and `sigma`.

    Window partitions stay small because each plant has at most one row per day.
    """
    plant_window = Window.partitionBy(CORE_CODE)

    def compute_yield(basis: str) -> Column:
        min_energy_mwh = (
            F.max(f"{basis}.peak_mw").over(plant_window) * MIN_FULL_LOAD_HOURS
        )
        has_enough_wind = col(f"{basis}.mwh") > greatest(min_energy_mwh, lit(0.0))
        return when(has_enough_wind, try_divide("verified_mwh", f"{basis}.mwh"))

    def compute_best_yield(daily_yield: Column | str) -> Column:
        return percentile(daily_yield, _BEST_DAYS_QUANTILE).over(plant_window)

    uses_estimate = col("basis") == "estimate"
    ratio = col("yield_ratio")
    healthy_ratio = median(when(ratio >= HEALTHY_RATIO * col("best"), ratio)).over(
        plant_window
    )
    prior_days_window = plant_window.orderBy(READING_DATE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    basis = when(
        compute_best_yield("estimate_yield") < HEALTHY_RATIO, "estimate"
    ).otherwise("curve")
    robust_sigma = median("step").over(plant_window) * _DIFF_TO_SIGMA
    return (
        daily_df.withColumn("estimate_yield", compute_yield("estimate"))
        .withColumn("basis", basis)
        .withColumn(
            "expected", when(uses_estimate, col("estimate")).otherwise(col("curve"))
        )
        .withColumn("yield_ratio", compute_yield("expected"))
        .withColumn("best", compute_best_yield(when(ratio > STANDSTILL_RATIO, ratio)))
        .withColumn(
            "step", F.abs(ratio - last(ratio, ignorenulls=True).over(prior_days_window))
        )
        .withColumn("usual_ratio", when(uses_estimate, 1.0).otherwise(healthy_ratio))
        .withColumn("sigma", greatest(robust_sigma, _MIN_SIGMA * col("usual_ratio")))
    )


def _is_operating_wind() -> Column:
    return col(WIND).between(*OPERATING_WIND_RANGE)
