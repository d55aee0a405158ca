"""Forecast each project's output several hours ahead.

The model predicts the project's mean output for that hour of day, plus a linear regression on the
deviation from the hourly mean at the forecast origin and over the preceding day. The shorter the
project's history, the more weight goes to the persistence baseline (the last known output).
"""

from datetime import date

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, greatest, hour, lit, when

from windlake.functions.instants import (
    SLOTS_PER_DAY,
    SLOTS_PER_HOUR,
    start_of_day,
    slot_start,
)
from windlake.functions.measures import is_finite
from windlake.models.regression import fit_linear
from windlake.operators.frames import filter_not_null
from windlake.operators.scoping import get_clean_portfolio_rows
from windlake.operators.timeline import with_lookback_columns, slot_no
from windlake.schema import CODE, INSTANT, PROJECT, SLOT_NO, VERIFIED
from windlake.sources.scratch import materialize

# Days of history at which the model gets half the weight. Hourly means over only a few days mostly
# reflect the weather on those days.
HALF_LIFE_DAYS = 4

_FEATURES = ["last_deviation", "day_deviation"]


def forecast_output(
    plants: DataFrame, registry: DataFrame, cutoff: date, hours_ahead: int = 6
) -> DataFrame:
    """Forecast the slots from `cutoff` onward with a model trained on the earlier slots.

    `baseline_mw` is the persistence baseline: the output `hours_ahead` hours earlier. Slots without
    a baseline are dropped. With n days of history the model has weight n / (n + 4), and the
    baseline has the remainder.
    """
    horizon_slots = hours_ahead * SLOTS_PER_HOUR

    def build_lag_features(window: WindowSpec) -> dict[str, Column]:
        origin_window = window.rangeBetween(-horizon_slots, -horizon_slots)
        prior_day_window = window.rangeBetween(
            1 - horizon_slots - SLOTS_PER_DAY, -horizon_slots
        )
        return {
            "baseline_mw": F.max("actual_mw").over(origin_window),
            "last_deviation": F.max("deviation").over(origin_window),
            "day_deviation": avg("deviation").over(prior_day_window),
        }

    project_output_df = materialize(
        _aggregate_project_output(plants, registry), "project-output"
    )
    is_before_cutoff = col("slot") < start_of_day(cutoff)
    hourly_means_df = (
        project_output_df.filter(is_before_cutoff & is_finite("actual_mw"))
        .groupBy(PROJECT, "hour")
        .agg(avg("actual_mw").alias("usual_mw"), count("*").alias("n_slots"))
    )
    deviation = when(is_finite("actual_mw"), col("actual_mw") - col("usual_mw"))
    series_df = project_output_df.join(
        hourly_means_df, [PROJECT, "hour"], "left"
    ).withColumn("deviation", deviation)
    features_df = with_lookback_columns(
        series_df, [PROJECT], horizon_slots + SLOTS_PER_DAY, build_lag_features
    )
    features_df = materialize(
        filter_not_null(features_df, "baseline_mw"), "forecast-examples"
    )

    training_df = filter_not_null(
        features_df.filter(is_before_cutoff), "deviation", *_FEATURES
    )
    prediction = col("usual_mw") + fit_linear(training_df, _FEATURES, "deviation")
    persistence = when(is_finite("baseline_mw"), col("baseline_mw"))
    model_weight = col("n_slots") / (col("n_slots") + HALF_LIFE_DAYS * SLOTS_PER_HOUR)
    correction = coalesce(model_weight * (prediction - persistence), lit(0.0))
    forecast = greatest(persistence + correction, lit(0.0)).alias("forecast_mw")
    return features_df.filter(~is_before_cutoff).select(
        PROJECT, "slot", "actual_mw", "baseline_mw", forecast
    )


def _aggregate_project_output(plants: DataFrame, registry: DataFrame) -> DataFrame:
    """Sum the per-plant means for each project and slot, to avoid double-counting revisions."""
    return (
        get_clean_portfolio_rows(filter_not_null(plants, INSTANT), registry)
        .groupBy(PROJECT, CODE, slot_no())
        .agg(avg(VERIFIED).alias("mw"))
        .groupBy(PROJECT, SLOT_NO)
        .agg(F.sum("mw").alias("actual_mw"))
        .withColumn("slot", slot_start(SLOT_NO))
        .withColumn("hour", hour("slot"))
    )
