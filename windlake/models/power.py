"""Fit each plant's power curve (unrestricted output by wind speed) using the method of bins."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    get,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from windlake.analytics.wind import BIN_WIDTH
from windlake.functions.instants import start_of_day
from windlake.functions.measures import MAX_WIND, is_finite, is_plausible_wind
from windlake.operators.frames import filter_not_null
from windlake.operators.joining import RESTRICTED, flag_restricted_readings
from windlake.schema import CORE_CODE, INSTANT, VERIFIED, WIND

MIN_TRAINING_ROWS = 48

# Curves are tabulated at every bin edge, up to one edge past the maximum plausible wind speed.
_LAST_BIN_EDGE = int(MAX_WIND / BIN_WIDTH) + 1


def predict_output(plants: DataFrame, complexes: DataFrame, cutoff: date) -> DataFrame:
    """Predict output for valid readings from `cutoff` on, training on earlier unrestricted ones."""
    readings = flag_restricted_readings(
        plants.filter(is_plausible_wind(WIND)), complexes
    )
    readings = filter_not_null(readings, VERIFIED)
    is_training = col(INSTANT) < start_of_day(cutoff)
    curves = fit_power_curves(
        readings.filter(is_training & ~col(RESTRICTED)), MIN_TRAINING_ROWS
    )
    return (
        readings.filter(~is_training)
        .join(curves, CORE_CODE)
        .select(
            CORE_CODE,
            INSTANT,
            WIND,
            VERIFIED,
            RESTRICTED,
            evaluate_power_curve().alias("predicted_mw"),
        )
    )


def fit_power_curves(training: DataFrame, min_rows: int = 1) -> DataFrame:
    """Fit a power curve for each plant with at least `min_rows` rows.

    `curve` is a fixed-size lookup array of output by wind speed. It interpolates linearly between
    the bin means and is constant outside their range.
    """
    has_finite_output = is_finite(VERIFIED)
    bins = training.groupBy(CORE_CODE, floor(col(WIND) / BIN_WIDTH)).agg(
        count("*").alias("n_rows"),
        avg(when(has_finite_output, col(WIND))).alias("wind"),
        avg(when(has_finite_output, col(VERIFIED))).alias("mw"),
    )
    knots = sort_array(collect_list(when(is_finite("mw"), struct("wind", "mw"))))
    edges = sequence(lit(0), lit(_LAST_BIN_EDGE))
    curve = transform(transform(edges, _count_knots_up_to), _interpolate_at_edge)
    return (
        bins.groupBy(CORE_CODE)
        .agg(F.sum("n_rows").alias("n_rows"), knots.alias("knots"))
        .filter(col("n_rows") >= min_rows)
        .select(CORE_CODE, curve.alias("curve"))
    )


def evaluate_power_curve() -> Column:
    """Interpolate a row's `curve` at its wind speed, which must be plausible.

    The result is finite and non-negative.
    """
    position = col(WIND) / BIN_WIDTH
    edge = floor(position).cast("int")
    fraction = position - edge
    return get("curve", edge) * (1 - fraction) + get("curve", edge + 1) * fraction


def _count_knots_up_to(edge: Column) -> Column:
    return size(F.filter("knots", lambda knot: knot["wind"] <= edge * BIN_WIDTH))


def _interpolate_at_edge(n_below: Column, edge: Column) -> Column:
    lower = get("knots", n_below - 1)
    upper = get("knots", n_below)
    fraction = (edge * BIN_WIDTH - lower["wind"]) / (upper["wind"] - lower["wind"])
    interpolated = lower["mw"] * (1 - fraction) + upper["mw"] * fraction
    return greatest(coalesce(interpolated, lower["mw"], upper["mw"]), lit(0.0))
