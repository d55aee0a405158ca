"""Grid-wide curtailment by location and time, computed from the complex feed only."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, row_number, when

from windlake.functions.instants import month_label
from windlake.functions.measures import (
    energy_mwh,
    slots_to_hours,
    percent,
    total_energy_mwh,
)
from windlake.operators.cleaning import clean, fill_missing_measures
from windlake.operators.frames import filter_not_null
from windlake.operators.joining import get_restriction_rows
from windlake.operators.name_keys import NameKeys
from windlake.operators.timeline import find_consecutive_runs, run_bounds, slot_no
from windlake.reports.restrictions import build_restriction_aggregates
from windlake.schema import (
    INSTANT,
    LIMITED_GENERATION,
    LOST_MWH,
    YEAR_MONTH,
    NAME_KEY,
    RESTRICTION_REASON,
    REFERENCE_GENERATION,
    RESTRICTED_HOURS,
    STATE,
)

# Reason codes reported in separate columns: energy surplus, reliability, external unavailability.
MAIN_REASONS = ("ENE", "CNF", "REL")


def losses_by_state(complexes: DataFrame) -> DataFrame:
    """Sum lost energy by state and month, with a column per main reason and one for all others."""
    reason = col(RESTRICTION_REASON)
    return (
        clean(filter_not_null(complexes, INSTANT))
        .groupBy(STATE, month_label(INSTANT).alias(YEAR_MONTH))
        .agg(
            total_energy_mwh(REFERENCE_GENERATION).alias("reference_mwh"),
            *(
                _sum_lost_energy(reason == code).alias(f"{code.lower()}_mwh")
                for code in MAIN_REASONS
            ),
            _sum_lost_energy(~reason.isin(*MAIN_REASONS)).alias("other_mwh"),
            _restricted_pct(),
        )
    )


def weekly_profile(complexes: DataFrame) -> DataFrame:
    """Return curtailment frequency and lost energy by state, weekday (1 is Monday) and hour."""
    weekday = (F.weekday(INSTANT) + 1).alias("day_of_week")
    hour = F.hour(INSTANT).alias("hora")
    return (
        clean(filter_not_null(complexes, INSTANT))
        .groupBy(STATE, weekday, hour)
        .agg(
            count("*").alias("n_rows"),
            count(RESTRICTION_REASON).alias("n_restricted"),
            _restricted_pct(),
            _sum_lost_energy(isnotnull(RESTRICTION_REASON)).alias(LOST_MWH),
        )
    )


def find_restriction_episodes(complexes: DataFrame) -> DataFrame:
    """Find runs of consecutive slots in which a complex was restricted for the same reason.

    Each slot uses its maximum limit, so the input does not need to be deduplicated.
    """
    slots = (
        NameKeys.of(complexes)
        .matchable(
            fill_missing_measures(filter_not_null(complexes, RESTRICTION_REASON))
        )
        .groupBy(NAME_KEY, RESTRICTION_REASON, slot_no())
        .agg(F.max(LIMITED_GENERATION).alias(LIMITED_GENERATION))
    )
    return find_consecutive_runs(
        slots, [NAME_KEY, RESTRICTION_REASON], totals=[LIMITED_GENERATION]
    ).select(
        NAME_KEY,
        RESTRICTION_REASON,
        *run_bounds(),
        slots_to_hours("n_slots").alias(RESTRICTED_HOURS),
        energy_mwh(LIMITED_GENERATION).alias(LOST_MWH),
    )


def top_complexes_by_loss(complexes: DataFrame, top: int = 10) -> DataFrame:
    """Return the `top` complexes by lost energy in each month, grouped by normalized name."""
    # Round to four decimals so that floating-point summation order does not break ties.
    rank_window = Window.partitionBy(YEAR_MONTH).orderBy(
        F.round(LOST_MWH, 4).desc(), NAME_KEY
    )
    return (
        get_restriction_rows(complexes, NameKeys.of(complexes))
        .groupBy(month_label(INSTANT).alias(YEAR_MONTH), NAME_KEY)
        .agg(*build_restriction_aggregates())
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= top)
        .select(YEAR_MONTH, "rank_no", NAME_KEY, RESTRICTED_HOURS, LOST_MWH)
    )


def _sum_lost_energy(condition: Column) -> Column:
    return total_energy_mwh(when(condition, col(LIMITED_GENERATION)))


def _restricted_pct() -> Column:
    return percent(count(RESTRICTION_REASON), count("*")).alias("restricted_pct")
