"""Quality checks on plant readings: freshness, completeness, gaps and sensor faults."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    when,
)

from windlake.functions.instants import (
    SLOTS_PER_DAY,
    truncate_to_day,
    format_timestamp,
    start_of_day,
    truncate_to_minute,
    month_label,
    slot_bitmask,
    slot_number,
    slot_start,
)
from windlake.functions.measures import percent, total_energy_mwh
from windlake.functions.names import plant_core
from windlake.operators.cleaning import (
    deduplicate_rows,
    drop_invalid_wind,
    get_valid_readings,
    is_wind_valid,
)
from windlake.operators.frames import repartition_across_cores, filter_not_null
from windlake.operators.scoping import build_project_lookup, filter_portfolio_plants
from windlake.operators.timeline import (
    find_change_points,
    find_consecutive_runs,
    find_repeated_slot_maxima,
    run_bounds,
    slot_no,
)
from windlake.quality.audit import COMPLETENESS_THRESHOLD
from windlake.schema import (
    CODE,
    CORE_CODE,
    READING_DATE,
    INSTANT,
    YEAR_MONTH,
    PROJECT,
    SLOT_NO,
    VERIFIED,
    WIND,
)


def check_project_freshness(
    plants: DataFrame, registry: DataFrame, fresh_from: date
) -> DataFrame:
    """Return each registered project's first and last valid reading time, with a `fresh` flag."""
    time_ranges = drop_invalid_wind(plants).groupBy(CODE)
    time_ranges = time_ranges.agg(
        F.min(INSTANT).alias("earliest"), F.max(INSTANT).alias("latest")
    )
    return (
        build_project_lookup(registry)
        .join(time_ranges, plant_core(CODE) == col(CORE_CODE), "left")
        .groupBy(PROJECT)
        .agg(
            truncate_to_minute(F.min("earliest")).alias("earliest"),
            truncate_to_minute(F.max("latest")).alias("latest"),
        )
        .select(
            "*",
            format_timestamp("latest").alias("latest_label"),
            coalesce(col("latest") >= start_of_day(fresh_from), lit(False)).alias(
                "fresh"
            ),
        )
    )


def compute_daily_completeness(
    plants: DataFrame,
    registry: DataFrame,
    first_day: date,
    last_day: date,
    threshold: float = COMPLETENESS_THRESHOLD,
) -> DataFrame:
    """Count the slots with a valid reading for every registered plant and calendar day."""
    n_slots = (
        bit_count(bit_or(slot_bitmask(slot_number(INSTANT))))
        .cast("long")
        .alias("n_slots")
    )
    slot_counts = (
        get_valid_readings(plants)
        .groupBy(CORE_CODE, truncate_to_day(INSTANT).alias(READING_DATE))
        .agg(n_slots)
    )
    date_spine = sequence(lit(first_day), lit(last_day))
    completeness_pct = percent("n_slots", lit(SLOTS_PER_DAY))
    return (
        repartition_across_cores(build_project_lookup(registry))
        .withColumn(READING_DATE, explode(date_spine))
        .join(slot_counts, [CORE_CODE, READING_DATE], "left")
        .fillna(0, ["n_slots"])
        .select(
            "*",
            completeness_pct.alias("pct"),
            (completeness_pct < threshold).alias("alert"),
        )
    )


def find_reading_gaps(plants: DataFrame, registry: DataFrame) -> DataFrame:
    """Find runs of missing slots between consecutive valid readings of each plant."""
    slot = col(SLOT_NO)
    previous_slot = col("previous")
    observed_slots = get_valid_readings(plants).select(CORE_CODE, slot_no()).distinct()
    run_starts = find_change_points(
        observed_slots, [CORE_CODE], SLOT_NO, SLOT_NO, lambda prev: slot - prev > 1
    )
    gaps = filter_not_null(run_starts, "previous").select(
        CORE_CODE,
        slot_start(previous_slot + 1).alias("gap_start"),
        slot_start(slot).alias("gap_end"),
        (slot - previous_slot - 1).alias("n_slots"),
    )
    return gaps.join(build_project_lookup(registry), CORE_CODE, "left")


def find_stuck_sensor_runs(valid_readings: DataFrame, min_slots: int = 6) -> DataFrame:
    """Find runs of at least `min_slots` slots in which a plant's valid wind speed is constant."""
    slot_readings = filter_not_null(valid_readings, WIND).select(
        CORE_CODE, slot_no(), col(WIND).alias("wind_ms")
    )
    if min_slots > 1:
        wind_speeds = find_repeated_slot_maxima(slot_readings, [CORE_CODE], "wind_ms")
    else:
        wind_speeds = slot_readings.groupBy(CORE_CODE, SLOT_NO).agg(
            F.max("wind_ms").alias("wind_ms")
        )
    runs = find_consecutive_runs(
        wind_speeds, [CORE_CODE, "wind_ms"], min_slots=min_slots
    )
    return runs.select(CORE_CODE, *run_bounds(), "n_slots", "wind_ms")


def compute_dropped_energy(plants: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute the metered energy dropped with invalid-wind rows per registered plant and month."""
    readings = deduplicate_rows(
        filter_portfolio_plants(filter_not_null(plants, INSTANT), registry)
    )
    is_valid = coalesce(is_wind_valid(readings), lit(False))
    n_rows = count("*")
    n_dropped = count_if(~is_valid)
    group_keys = [
        plant_core(CODE).alias(CORE_CODE),
        month_label(INSTANT).alias(YEAR_MONTH),
        PROJECT,
    ]
    return readings.groupBy(*group_keys).agg(
        n_rows.alias("n_rows"),
        n_dropped.alias("n_dropped"),
        percent(n_dropped, n_rows).alias("dropped_pct"),
        total_energy_mwh(when(~is_valid, col(VERIFIED))).alias("dropped_mwh"),
        total_energy_mwh(when(is_valid, col(VERIFIED))).alias("kept_mwh"),
    )
