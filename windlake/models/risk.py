"""Predict the day-ahead probability that a complex is curtailed in each half-hour slot.

A logistic regression combines the grid-wide curtailment rate for that time of the week with the
complex's own history up to the previous day. Each complex-day is encoded as two bitmasks with one
bit per slot, so weeks of history take only a few values to shuffle.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bit_get,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exp,
    explode,
    greatest,
    isnotnull,
    lit,
    log,
    map_from_entries,
    sequence,
    size,
    struct,
    try_element_at,
    weekday,
    when,
)

from windlake.functions.instants import (
    SLOTS_PER_DAY,
    start_of_day,
    slot_bitmask,
    slot_number,
    slot_start,
)
from windlake.models.regression import fit_logistic
from windlake.operators.frames import repartition_across_cores
from windlake.operators.name_keys import NameKeys
from windlake.operators.timeline import with_lookback_columns
from windlake.schema import INSTANT, NAME_KEY, RESTRICTION_REASON, SLOT_NO
from windlake.sources.scratch import materialize

HISTORY_DAYS = 14

# Exponential decay constant, in slots, for the effect of a restriction active at midnight.
_CARRY_OVER_SLOTS = 16

# Pseudo-count that shrinks a slot's rate for a day type (e.g. Sunday) towards its overall rate.
_PRIOR_WEIGHT = 30

_FEATURES = [
    "grid_log_odds",
    "recent_rate",
    "recent_slot_rate",
    "yesterday_rate",
    "carry_over",
]


def predict_curtailment_risk(complexes: DataFrame, cutoff: date) -> DataFrame:
    """Return the actual outcome and day-ahead risk per complex and slot from `cutoff` on."""
    slots = _build_slot_features(
        materialize(_build_daily_bitmasks(complexes), "curtailed-days")
    )
    is_training = col("day_start") < slot_number(start_of_day(cutoff))
    grid_rates = materialize(
        _compute_grid_curtailment_rates(slots.filter(is_training)), "grid-rates"
    )

    day_type = col("day_type")
    rate = coalesce(try_element_at("rate_by_day_type", day_type), "rate", lit(0.5))
    examples = slots.join(grid_rates, "slot_of_day", "left")
    examples = examples.withColumn("grid_log_odds", log(rate / (1 - rate)))
    risk = fit_logistic(examples.filter(is_training), _FEATURES, "curtailed")
    return examples.filter(~is_training).select(
        NAME_KEY, "slot", "curtailed", risk.alias("risk")
    )


def _build_daily_bitmasks(complexes: DataFrame) -> DataFrame:
    """Build bitmasks of observed (`seen`) and curtailed (`hit`) slots per complex and day.

    Each row also includes the `hit` bitmasks of the preceding days.
    """

    def build_lookback_columns(window: WindowSpec) -> dict[str, Column]:
        recent_window = window.rangeBetween(-HISTORY_DAYS * SLOTS_PER_DAY, -1)
        yesterday_window = window.rangeBetween(-SLOTS_PER_DAY, -1)
        return {
            "recent_hits": collect_list("hit").over(recent_window),
            "yesterday_hit": coalesce(F.max("hit").over(yesterday_window), lit(0)),
        }

    slot = slot_number(INSTANT)
    daily_masks = (
        NameKeys.of(complexes)
        .matchable(complexes)
        .groupBy(NAME_KEY, (slot - slot % SLOTS_PER_DAY).alias(SLOT_NO))
        .agg(
            bit_or(slot_bitmask(slot)).alias("seen"),
            bit_or(
                when(isnotnull(RESTRICTION_REASON), slot_bitmask(slot)).otherwise(0)
            ).alias("hit"),
        )
    )
    daily_masks = with_lookback_columns(
        daily_masks, [NAME_KEY], HISTORY_DAYS * SLOTS_PER_DAY, build_lookback_columns
    )
    recent_rate = _mean_over_recent_days(lambda mask: bit_count(mask) / SLOTS_PER_DAY)
    return daily_masks.withColumnRenamed(SLOT_NO, "day_start").withColumn(
        "recent_rate", recent_rate
    )


def _build_slot_features(daily_masks: DataFrame) -> DataFrame:
    slot_of_day = col("slot_of_day")
    slot = slot_start(col("day_start") + slot_of_day)
    curtailed_at_midnight = bit_get("yesterday_hit", lit(SLOTS_PER_DAY - 1))
    return (
        repartition_across_cores(daily_masks)
        .withColumn("slot_of_day", explode(sequence(lit(0), lit(SLOTS_PER_DAY - 1))))
        .filter(bit_get("seen", slot_of_day) == 1)
        .withColumns(
            {
                "slot": slot,
                "curtailed": bit_get("hit", slot_of_day) == 1,
                # Monday to Friday share one day type; Saturday and Sunday each have their own.
                "day_type": greatest(weekday(slot), lit(4)),
                "recent_slot_rate": _mean_over_recent_days(
                    lambda mask: bit_get(mask, slot_of_day)
                ),
                "yesterday_rate": bit_count("yesterday_hit") / SLOTS_PER_DAY,
                "carry_over": curtailed_at_midnight
                * exp(-slot_of_day / _CARRY_OVER_SLOTS),
            }
        )
    )


def _mean_over_recent_days(value_fn: Callable[[Column], Column]) -> Column:
    total = aggregate("recent_hits", lit(0.0), lambda acc, mask: acc + value_fn(mask))
    return total / greatest(size("recent_hits"), lit(1))


def _compute_grid_curtailment_rates(training: DataFrame) -> DataFrame:
    """Compute the smoothed curtailment rate per slot of the day, overall and by day type."""
    slot_window = Window.partitionBy("slot_of_day")
    rate = (F.sum("hits").over(slot_window) + 1) / (
        F.sum("n_slots").over(slot_window) + 2
    )
    day_type_rate = (col("hits") + col("rate") * _PRIOR_WEIGHT) / (
        col("n_slots") + _PRIOR_WEIGHT
    )
    rate_by_day_type = map_from_entries(collect_list(struct("day_type", day_type_rate)))
    return (
        training.groupBy("slot_of_day", "day_type")
        .agg(count("*").alias("n_slots"), count_if("curtailed").alias("hits"))
        .withColumn("rate", rate)
        .groupBy("slot_of_day", "rate")
        .agg(rate_by_day_type.alias("rate_by_day_type"))
    )
