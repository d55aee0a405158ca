"""Impute a plant's wind speed from the other plants in its complex."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    regr_slope,
    try_divide,
    when,
)

from windlake.functions.instants import start_of_day, slot_start
from windlake.functions.measures import MAX_WIND, MIN_WIND, clamp, is_plausible_wind
from windlake.operators.cleaning import get_keyed_readings, is_wind_valid
from windlake.operators.frames import filter_not_null
from windlake.operators.name_keys import NameKeys
from windlake.operators.timeline import slot_no
from windlake.schema import CORE_CODE, INSTANT, NAME_KEY, SLOT_NO, WIND

MIN_TRAINING_SLOTS = 48

# Sum wind speeds as integer micrometres per second so a plant's own can be subtracted exactly.
_UNITS_PER_MS = 10**6


def impute_wind_from_neighbours(plants: DataFrame, cutoff: date) -> DataFrame:
    """Estimate each plant's wind speed for slots from `cutoff` on where a neighbour has valid wind.

    A linear regression of the plant's wind speed on its neighbours' mean is fitted per plant and
    complex on data before `cutoff`. `observed_wind` is null where the plant's own sensor failed;
    the estimate never uses it.
    """
    readings = (
        NameKeys.of(plants)
        .attach(get_keyed_readings(plants))
        .filter(col(NAME_KEY) != "")
    )
    is_training = col(INSTANT) < start_of_day(cutoff)
    coefficients = (
        filter_not_null(
            _with_neighbour_wind(readings.filter(is_training)), "observed_wind"
        )
        .groupBy(NAME_KEY, CORE_CODE)
        .agg(
            count("*").alias("n_slots"),
            avg("observed_wind").alias("own_mean"),
            avg("neighbour_wind").alias("neighbour_mean"),
            coalesce(regr_slope("observed_wind", "neighbour_wind"), lit(1.0)).alias(
                "slope"
            ),
        )
        .filter(col("n_slots") >= MIN_TRAINING_SLOTS)
    )
    deviation = col("neighbour_wind") - col("neighbour_mean")
    estimate = clamp(col("own_mean") + col("slope") * deviation, MIN_WIND, MAX_WIND)
    return (
        _with_neighbour_wind(readings.filter(~is_training))
        .join(coefficients, [NAME_KEY, CORE_CODE])
        .withColumns({"slot": slot_start(SLOT_NO), "predicted_wind": estimate})
        .select(NAME_KEY, CORE_CODE, "slot", "observed_wind", "predicted_wind")
    )


def _with_neighbour_wind(readings: DataFrame) -> DataFrame:
    """Return each plant's wind speed per slot, with the leave-one-out mean of its complex."""
    is_usable = is_wind_valid(readings) & is_plausible_wind(WIND)
    plant_slots = readings.groupBy(NAME_KEY, CORE_CODE, slot_no())
    plant_slots = plant_slots.agg(
        F.max(when(is_usable, col(WIND))).alias("observed_wind")
    )
    units = (col("observed_wind") * _UNITS_PER_MS).cast("long")
    totals = plant_slots.groupBy(SLOT_NO, NAME_KEY).agg(
        F.sum(units).alias("all_units"), count(units).alias("n_observed")
    )
    n_neighbours = col("n_observed") - isnotnull(units).cast("int")
    neighbour_units = col("all_units") - coalesce(units, lit(0))
    return (
        plant_slots.join(totals, [SLOT_NO, NAME_KEY])
        .filter(n_neighbours > 0)
        .withColumn(
            "neighbour_wind", try_divide(neighbour_units, n_neighbours * _UNITS_PER_MS)
        )
    )
