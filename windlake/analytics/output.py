"""Generation volume and variability metrics for plants and projects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lag,
    lit,
    percentile,
    percentile_approx,
    posexplode,
    sequence,
    when,
)

from windlake.functions.instants import (
    SLOTS_PER_DAY,
    truncate_to_day,
    month_label,
    slot_start,
)
from windlake.functions.measures import energy_mwh, percent, total, total_energy_mwh
from windlake.functions.names import plant_core
from windlake.operators.cleaning import (
    repartition_by_series,
    clean,
    get_distinct_valid_readings,
    get_valid_readings,
)
from windlake.operators.frames import filter_not_null
from windlake.operators.scoping import get_clean_portfolio_rows, build_project_lookup
from windlake.operators.timeline import (
    with_lookback_columns,
    slot_no,
    with_rolling_sums,
)
from windlake.schema import (
    CODE,
    CORE_CODE,
    INSTANT,
    YEAR_MONTH,
    PROJECT,
    SLOT_NO,
    SUBSYSTEM,
    VERIFIED,
)

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
QUANTILE_ACCURACY = 1000

_SLOTS_PER_WEEK = 7 * SLOTS_PER_DAY


def market_share(plants: DataFrame, registry: DataFrame) -> DataFrame:
    """Compare the portfolio's plant count and energy with the market's, by subsystem and month."""
    in_portfolio = isnotnull(PROJECT)
    return (
        clean(filter_not_null(repartition_by_series(plants), INSTANT))
        .groupBy(
            SUBSYSTEM,
            month_label(INSTANT).alias(YEAR_MONTH),
            plant_core(CODE).alias(CORE_CODE),
        )
        .agg(total_energy_mwh(VERIFIED).alias("mwh"))
        .join(build_project_lookup(registry), CORE_CODE, "left")
        .groupBy(SUBSYSTEM, YEAR_MONTH)
        .agg(
            count(CORE_CODE).alias("market_plants"),
            count_if(in_portfolio).alias("portfolio_plants"),
            total("mwh").alias("market_mwh"),
            total(when(in_portfolio, col("mwh"))).alias("portfolio_mwh"),
        )
        .withColumn("share_pct", percent("portfolio_mwh", "market_mwh"))
    )


def compute_rolling_energy(plants: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each project's output per slot with trailing one-day and one-week energy totals."""
    slot_output = (
        get_clean_portfolio_rows(filter_not_null(plants, INSTANT), registry)
        .groupBy(PROJECT, slot_no())
        .agg(F.sum(VERIFIED).alias("slot_mw"))
    )
    mwh = energy_mwh("slot_mw")
    rolling_day = with_rolling_sums(
        slot_output, [PROJECT], SLOTS_PER_DAY, {"day_mwh": mwh, "day_slots": lit(1)}
    )
    return with_rolling_sums(
        rolling_day, [PROJECT], _SLOTS_PER_WEEK, {"week_mwh": mwh}
    ).select(
        PROJECT,
        slot_start(SLOT_NO).alias("slot"),
        "slot_mw",
        "day_mwh",
        "week_mwh",
        "day_slots",
    )


def compute_ramp_stats(plants: DataFrame) -> DataFrame:
    """Summarize output changes between consecutive slots, by plant and month."""
    slot_output = (
        filter_not_null(get_valid_readings(plants), VERIFIED)
        .groupBy(CORE_CODE, slot_no())
        .agg(F.max(VERIFIED).alias("mw"))
    )
    ramp_mw = col("mw") - col("previous_mw")
    return (
        _with_previous_output(slot_output, reach=1)
        .filter("slots_since = 1")
        .groupBy(CORE_CODE, month_label(slot_start(SLOT_NO)).alias(YEAR_MONTH))
        .agg(
            count("*").alias("n_steps"),
            F.max(ramp_mw).alias("max_step_mw"),
            F.min(ramp_mw).alias("min_step_mw"),
            avg(F.abs(ramp_mw)).alias("mean_abs_step_mw"),
        )
    )


def interpolate_output_gaps(plants: DataFrame, max_gap_slots: int = 4) -> DataFrame:
    """Average output per plant and slot, and linearly interpolate gaps of up to `max_gap_slots`."""
    slot_output = (
        filter_not_null(get_distinct_valid_readings(plants), VERIFIED)
        .groupBy(CORE_CODE, slot_no())
        .agg(avg(VERIFIED).alias("mw"))
    )
    mw = col("mw")
    slots_since = col("slots_since")
    slots_back = col("slots_back")
    slots_to_fill = when(slots_since <= max_gap_slots + 1, slots_since - 1).otherwise(0)
    interpolated_mw = mw + (col("previous_mw") - mw) * slots_back / slots_since
    return (
        _with_previous_output(slot_output, reach=max_gap_slots + 1)
        .withColumn("slots_back", explode(sequence(lit(0), slots_to_fill)))
        .select(
            CORE_CODE,
            slot_start(col(SLOT_NO) - slots_back).alias("slot"),
            when(slots_back > 0, interpolated_mw).otherwise(mw).alias("verified_mw"),
            (slots_back > 0).alias("filled"),
        )
    )


def energy_exceedance(plants: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute the daily energy each project exceeds on 50%, 75% and 90% of days (P50, P75, P90).

    Exact percentiles are affordable here because each group holds only one value per day.
    """
    quantiles = {"p50_mwh": 0.5, "p75_mwh": 0.25, "p90_mwh": 0.1}
    return (
        get_clean_portfolio_rows(filter_not_null(plants, INSTANT), registry)
        .groupBy(PROJECT, truncate_to_day(INSTANT))
        .agg(total_energy_mwh(VERIFIED).alias("mwh"))
        .groupBy(PROJECT)
        .agg(
            count("*").alias("n_days"),
            avg("mwh").alias("mean_mwh"),
            *(
                percentile("mwh", quantile).alias(name)
                for name, quantile in quantiles.items()
            ),
        )
    )


def duration_curves(plants: DataFrame, step_pct: int = 5) -> DataFrame:
    """Approximate each plant's duration curve: the output exceeded 5%, 10%, etc. of the time."""
    quantiles = [1 - pct / 100 for pct in range(step_pct, 100, step_pct)]
    return (
        filter_not_null(get_distinct_valid_readings(plants), VERIFIED)
        .groupBy(CORE_CODE)
        .agg(
            count("*").alias("n_rows"),
            percentile_approx(VERIFIED, quantiles, QUANTILE_ACCURACY).alias("curve"),
        )
        .select(CORE_CODE, "n_rows", posexplode("curve").alias("step", "verified_mw"))
        .withColumn("exceeded_pct", (col("step") + 1) * step_pct)
        .select(CORE_CODE, "exceeded_pct", "n_rows", "verified_mw")
    )


def _with_previous_output(slot_output: DataFrame, reach: int) -> DataFrame:
    """Add each plant's previous output and the slots elapsed, with a lookback of `reach` slots."""
    return with_lookback_columns(
        slot_output,
        [CORE_CODE],
        reach,
        lambda window: {
            "previous_mw": lag("mw").over(window),
            "slots_since": col(SLOT_NO) - lag(SLOT_NO).over(window),
        },
    )
