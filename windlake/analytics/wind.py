"""Wind speed distributions and plant performance during unrestricted periods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    get,
    percentile_approx,
    sqrt,
    try_divide,
)

from windlake.analytics.output import QUANTILE_ACCURACY
from windlake.functions.instants import month_label
from windlake.functions.measures import is_plausible_wind
from windlake.operators.cleaning import drop_invalid_wind
from windlake.operators.frames import filter_not_null
from windlake.operators.joining import get_unrestricted_readings
from windlake.operators.medians import summarize_with_median
from windlake.schema import (
    CORE_CODE,
    ESTIMATED,
    INSTANT,
    YEAR_MONTH,
    PROJECT,
    SUBSYSTEM,
    VERIFIED,
    WIND,
)
from windlake.sources.scratch import materialize

# Width of the power curve's wind speed bins, in m/s.
BIN_WIDTH = 0.5


def wind_quantiles(plants: DataFrame) -> DataFrame:
    """Compute approximate quantiles of valid, plausible wind speeds by subsystem and month."""
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
    approx_quantiles = percentile_approx(
        WIND, list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        drop_invalid_wind(filter_not_null(plants, INSTANT))
        .filter(is_plausible_wind(WIND))
        .groupBy(SUBSYSTEM, month_label(INSTANT).alias(YEAR_MONTH))
        .agg(
            count("*").alias("n_rows"),
            *(
                get(approx_quantiles, index).alias(name)
                for index, name in enumerate(quantiles)
            ),
        )
    )


def binned_power_curves(plants: DataFrame, complexes: DataFrame) -> DataFrame:
    """Compute mean and exact median output per plant and wind bin, excluding restricted periods."""
    wind_bin = (floor(col(WIND) / BIN_WIDTH) * BIN_WIDTH).alias("wind_bin")
    unrestricted = get_unrestricted_readings(
        plants.filter(is_plausible_wind(WIND)), complexes
    )
    points = filter_not_null(unrestricted, VERIFIED).select(
        CORE_CODE, wind_bin, WIND, VERIFIED
    )
    curves = summarize_with_median(
        materialize(points, "curve-points"),
        [CORE_CODE, "wind_bin"],
        VERIFIED,
        avg(WIND).alias("mean_wind"),
        avg(VERIFIED).alias("mean_mw"),
    )
    return curves.withColumnRenamed("median", "median_mw")


def estimate_errors(
    plants: DataFrame, complexes: DataFrame, registry: DataFrame
) -> DataFrame:
    """Score the grid operator's estimates against metered output, excluding restricted periods."""
    unrestricted = get_unrestricted_readings(plants, complexes, registry)
    error = col(ESTIMATED) - col(VERIFIED)
    return (
        filter_not_null(unrestricted, ESTIMATED, VERIFIED)
        .groupBy(PROJECT, month_label(INSTANT).alias(YEAR_MONTH))
        .agg(
            count("*").alias("n_rows"),
            avg(error).alias("bias_mw"),
            avg(F.abs(error)).alias("mae_mw"),
            sqrt(avg(error * error)).alias("rmse_mw"),
            try_divide(F.sum(VERIFIED), F.sum(ESTIMATED)).alias("performance_ratio"),
        )
    )
