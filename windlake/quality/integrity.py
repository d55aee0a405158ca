"""Check the snowflake schema's unique and foreign key constraints, which Parquet does not enforce.

Warehouse tables are overwritten one at a time. If a build fails partway through, facts can
reference keys that no longer exist in a dimension, and reports would silently drop those facts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from windlake.operators.frames import union_all
from windlake.schema import (
    CODE,
    COMPLEX,
    COMPLEX_FK,
    COMPLEX_ID,
    PLANT_FK,
    PLANT_ID,
    TIME_FK,
    TIME_ID,
)
from windlake.sources.lake import (
    COMPLEX_DIMENSION,
    GENERATION_FACT,
    PLANT_DIMENSION,
    RESTRICTION_FACT,
    TIME_DIMENSION,
    Warehouse,
)

# Columns read by the integrity checks, per table.
KEY_COLUMNS = {
    TIME_DIMENSION: (TIME_ID,),
    COMPLEX_DIMENSION: (COMPLEX_ID, COMPLEX),
    PLANT_DIMENSION: (PLANT_ID, CODE, COMPLEX_FK),
    GENERATION_FACT: (TIME_FK, PLANT_FK),
    RESTRICTION_FACT: (TIME_FK, COMPLEX_FK),
}

# Keys expected to be unique. Fact tables contain duplicate keys where readings were revised.
_UNIQUE_KEYS = [
    (TIME_DIMENSION, [TIME_ID]),
    (COMPLEX_DIMENSION, [COMPLEX_ID]),
    (COMPLEX_DIMENSION, [COMPLEX]),
    (PLANT_DIMENSION, [PLANT_ID]),
    (PLANT_DIMENSION, [CODE]),
    (GENERATION_FACT, [TIME_FK, PLANT_FK]),
    (RESTRICTION_FACT, [TIME_FK, COMPLEX_FK]),
]

# (table, foreign key, referenced dimension, primary key)
_FOREIGN_KEYS = [
    (PLANT_DIMENSION, COMPLEX_FK, COMPLEX_DIMENSION, COMPLEX_ID),
    (GENERATION_FACT, TIME_FK, TIME_DIMENSION, TIME_ID),
    (GENERATION_FACT, PLANT_FK, PLANT_DIMENSION, PLANT_ID),
    (RESTRICTION_FACT, TIME_FK, TIME_DIMENSION, TIME_ID),
    (RESTRICTION_FACT, COMPLEX_FK, COMPLEX_DIMENSION, COMPLEX_ID),
]


def check_key_integrity(warehouse: Warehouse) -> DataFrame:
    """Return one row per key constraint, counting checked rows and duplicate or orphaned rows."""
    row_count = col("count")
    results = []
    for table, columns in _UNIQUE_KEYS:
        key_counts = warehouse.table(table).groupBy(*columns).count()
        results.append(
            _summarize_key_check(
                key_counts.withColumn("bad", row_count - 1), "unique", table, columns
            )
        )
    for table, foreign_key, dimension, primary_key in _FOREIGN_KEYS:
        dimension_keys = warehouse.table(dimension).select(primary_key).distinct()
        fk_counts = warehouse.table(table).groupBy(foreign_key).count()
        key_counts = fk_counts.join(
            dimension_keys, col(foreign_key) == col(primary_key), "left"
        )
        orphan_counts = key_counts.withColumn(
            "bad", when(isnull(primary_key), row_count)
        )
        results.append(
            _summarize_key_check(orphan_counts, "foreign", table, [foreign_key])
        )
    return union_all(results).fillna(0).withColumn("passed", col("n_violations") == 0)


def _summarize_key_check(
    key_counts: DataFrame, key_kind: str, table: str, columns: list[str]
) -> DataFrame:
    return key_counts.agg(
        F.sum("count").alias("n_rows"), F.sum("bad").alias("n_violations")
    ).select(
        lit(table).alias("table_name"),
        lit(key_kind).alias("key_kind"),
        lit(", ".join(columns)).alias("key_columns"),
        "*",
    )
