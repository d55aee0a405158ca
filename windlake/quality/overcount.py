"""Measure double counting in the reported generation.

The warehouse drops only exact duplicates. A revised reading is counted alongside the one it
supersedes, and join fan-out repeats a reading for each distinct complex row at that timestamp.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, max_by, struct, when

from windlake.functions.instants import month_label
from windlake.functions.measures import percent, total_energy_mwh
from windlake.functions.names import plant_core
from windlake.operators.cleaning import (
    READING_PRECEDENCE,
    clean,
    normalize_feed_rows,
    replace_nan_with_null,
)
from windlake.operators.frames import range_partition, null_safe_join, filter_not_null
from windlake.operators.joining import JOIN_KEYS
from windlake.operators.name_keys import NameKeys
from windlake.operators.scoping import filter_portfolio_plants
from windlake.schema import (
    CODE,
    FILE_MONTH,
    FLAG,
    INSTANT,
    YEAR_MONTH,
    PROJECT,
    VERIFIED,
)
from windlake.sources.scratch import materialize


def compute_energy_overcount(
    plants: DataFrame, complexes: DataFrame, registry: DataFrame
) -> DataFrame:
    """Split `reported_mwh` into current, superseded and multiplied energy per project and month.

    The current reading is the one that `upsert_readings` keeps, regardless of its flag. If it is
    flagged as invalid it contributes zero, and all valid readings it replaced count as superseded.
    """
    name_keys = NameKeys.of(plants, complexes)
    raw = replace_nan_with_null(
        filter_portfolio_plants(filter_not_null(plants, INSTANT), registry)
    )
    raw = range_partition(raw, PROJECT, INSTANT)
    versions = raw.groupBy(*normalize_feed_rows(raw).columns).agg(
        F.max(FILE_MONTH).alias(FILE_MONTH)
    )
    duplicate_keys = (
        name_keys.attach(clean(complexes))
        .groupBy(*JOIN_KEYS)
        .count()
        .filter("count > 1")
    )
    duplicate_keys = materialize(duplicate_keys, "repeated-keys")
    readings = null_safe_join(
        name_keys.attach(versions), duplicate_keys, JOIN_KEYS, "left"
    )

    reported_mw = coalesce(when(col(FLAG) == 0, col(VERIFIED)), lit(0.0))
    current_mw = max_by(reported_mw, struct(*READING_PRECEDENCE))
    components = {
        "current_mwh": current_mw,
        "superseded_mwh": F.sum(reported_mw) - current_mw,
        "multiplied_mwh": F.sum(reported_mw * (col("count") - 1)),
    }
    overcount_mwh = col("superseded_mwh") + col("multiplied_mwh")
    return (
        readings.groupBy(INSTANT, plant_core(CODE), PROJECT)
        .agg(
            bool_or(col(FLAG) == 0).alias("seen"),
            *(components[name].alias(name) for name in components)
        )
        .filter("seen")
        .groupBy(PROJECT, month_label(INSTANT).alias(YEAR_MONTH))
        .agg(*(total_energy_mwh(name).alias(name) for name in components))
        .withColumn("reported_mwh", col("current_mwh") + overcount_mwh)
        .withColumn("overcount_pct", percent(overcount_mwh, "current_mwh"))
    )
