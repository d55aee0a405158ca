"""Fit maximum-likelihood Weibull distributions to the wind speeds of all plants in parallel.

Let x = ln(wind / the plant's maximum wind), so that exp(k*x) cannot overflow, and let m(k) be the
mean of x weighted by exp(k*x), minus its unweighted mean. The shape k solves k*m(k) = 1. Since m
increases with k, the root always lies between k and 1/m(k). This brackets Newton's method, which
runs on ln k and falls back to bisection. Each iteration is one aggregation over the plants that
have not converged, so a plant's readings never have to be collected into a single task.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    sqrt,
    var_pop,
    when,
)

from windlake.functions.measures import is_plausible_wind
from windlake.operators.cleaning import get_distinct_valid_readings
from windlake.schema import CORE_CODE, WIND
from windlake.sources.scratch import materialize

MIN_READINGS = 30
MIN_SPREAD = 1.0

# A fit has converged when |ln(k*m(k))|, which bounds the relative error of k, is below this.
_TOLERANCE = 1e-9

# After this many iterations only bisection is used, which guarantees that the loop terminates.
_MAX_NEWTON_ITERATIONS = 12


def fit_weibull(plants: DataFrame) -> DataFrame:
    """Fit shape and scale for each plant with enough positive wind speeds and enough spread."""
    usable_readings = plants.filter(is_plausible_wind(WIND) & (col(WIND) > 0))
    # The existing partitioning colocates a plant's readings, so each iteration shuffles only a few
    # rows per plant.
    wind_speeds = materialize(
        get_distinct_valid_readings(usable_readings).select(CORE_CODE, WIND), "winds"
    )

    fits = materialize(_compute_initial_estimates(wind_speeds), "weibull")
    iteration = 0
    while not fits.filter("NOT converged").isEmpty():
        refined = _refine_estimates(
            fits.filter("NOT converged"),
            wind_speeds,
            newton=iteration < _MAX_NEWTON_ITERATIONS,
        )
        fits = materialize(fits.filter("converged").unionByName(refined), "weibull")
        iteration += 1
    return fits.select(CORE_CODE, "n_rows", "mean_wind", "shape_k", "scale_c")


def _compute_initial_estimates(wind_speeds: DataFrame) -> DataFrame:
    """Estimate each plant's initial shape from the variance of its log wind speeds."""
    log_variance = var_pop(log(WIND))
    return (
        wind_speeds.groupBy(CORE_CODE)
        .agg(
            count("*").alias("n_rows"),
            avg(WIND).alias("mean_wind"),
            F.min(WIND).alias("min_wind"),
            F.max(WIND).alias("max_wind"),
            (math.pi / sqrt(6 * greatest(log_variance, lit(1e-12)))).alias("shape_k"),
        )
        .filter(col("n_rows") >= MIN_READINGS)
        .filter(col("max_wind") - col("min_wind") >= MIN_SPREAD)
        .withColumns(
            {
                "scale_c": lit(None).cast("double"),
                "low": lit(0.0),
                "high": lit(math.inf),
                "converged": lit(False),
            }
        )
    )


def _refine_estimates(
    fits: DataFrame, wind_speeds: DataFrame, newton: bool
) -> DataFrame:
    """Run one iteration: mark each fit as converged, or narrow its bracket and update its shape."""
    shape = col("shape_k")
    x = log(col(WIND) / col("max_wind"))
    weight = exp(shape * x)
    weighted_mean = F.sum(weight * x) / F.sum(weight)
    weighted_variance = (
        F.sum(weight * x * x) / F.sum(weight) - weighted_mean * weighted_mean
    )
    moments = (
        wind_speeds.join(fits, CORE_CODE)
        .groupBy(CORE_CODE)
        .agg(
            avg(weight).alias("mean_power"),
            (weighted_mean - avg(x)).alias("m"),
            weighted_variance.alias("m_slope"),
        )
    )

    m = col("m")
    low = col("low")
    high = col("high")
    residual = log(shape * m)
    newton_step = shape * exp(-residual / (1 + shape * col("m_slope") / m))
    next_shape = (
        when(col("converged"), shape)
        .when(lit(newton) & newton_step.between(low, high), newton_step)
        .otherwise(sqrt(low * high))
    )
    return (
        fits.join(moments, CORE_CODE)
        .withColumns(
            {
                "converged": (F.abs(residual) < _TOLERANCE)
                | (high - low < _TOLERANCE * low),
                "scale_c": col("max_wind") * F.pow("mean_power", 1 / shape),
            }
        )
        .withColumns(
            {
                "low": greatest(low, least(shape, 1 / m)),
                "high": least(high, greatest(shape, 1 / m)),
            }
        )
        .withColumn("shape_k", next_shape)
        .select(fits.columns)
    )
