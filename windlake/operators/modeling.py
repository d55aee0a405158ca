"""Model the analytic table as a snowflake schema: two facts; time, plant and complex dimensions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from windlake.functions.instants import calendar_parts, time_key_to_timestamp, time_key
from windlake.operators.frames import (
    null_safe_join,
    filter_not_null,
    add_missing_string_columns,
)
from windlake.operators.numbering import add_row_numbers
from windlake.schema import (
    CODE,
    COMPLEX,
    COMPLEX_FK,
    COMPLEX_ID,
    ESTIMATED,
    INSTANT,
    LIMITED_GENERATION,
    MINUTE_TIMESTAMP,
    PLANT_FK,
    PLANT_ID,
    PROJECT,
    RESTRICTION_REASON,
    REFERENCE_GENERATION,
    STATE,
    SUBSYSTEM,
    TIME_FK,
    TIME_ID,
    VERIFIED,
    WIND,
)
from windlake.session import run_in_parallel
from windlake.sources.lake import (
    COMPLEX_DIMENSION,
    GENERATION_FACT,
    PLANT_DIMENSION,
    RESTRICTION_FACT,
    TIME_DIMENSION,
    Warehouse,
)
from windlake.sources.scratch import materialize

# Dimension attributes that can have conflicting values in the facts: kind -> (subject, attribute).
ATTRIBUTES = {
    "plant_complexes": (CODE, COMPLEX),
    "complex_states": (COMPLEX, STATE),
    "complex_subsystems": (COMPLEX, SUBSYSTEM),
}


@dataclass(frozen=True)
class DimensionalModel:
    """A warehouse ready to be written or queried, and the attribute conflicts resolved for it."""

    warehouse: Warehouse
    conflicts: DataFrame


def build_model(
    analytic_df: DataFrame, keys_from: Warehouse | None = None
) -> DimensionalModel:
    """Build the dimensional model from the analytic rows with a non-null timestamp.

    The state and subsystem columns are optional. The plant and complex dimensions are computed
    eagerly, in one pass. Each of the other tables rescans `analytic_df` when it is used, so pass a
    persisted table if you need them. Plants and complexes already in the `keys_from` warehouse
    keep their surrogate keys, and new ones get higher keys.
    """
    spark = analytic_df.sparkSession
    facts = add_missing_string_columns(
        filter_not_null(analytic_df, INSTANT), STATE, SUBSYSTEM
    )
    attributes = materialize(resolve_attributes(facts), "attributes")
    complexes, plants = run_in_parallel(
        spark,
        lambda: _build_complex_dimension(attributes, keys_from and keys_from.complexes),
        lambda: _build_plant_dimension(attributes, keys_from and keys_from.plants),
    )
    builders = {
        TIME_DIMENSION: lambda: build_time_dimension(facts),
        COMPLEX_DIMENSION: lambda: complexes,
        PLANT_DIMENSION: lambda: _with_complex_key(plants, complexes),
        GENERATION_FACT: lambda: build_generation_fact(facts, plants),
        RESTRICTION_FACT: lambda: build_restriction_fact(facts, complexes),
    }
    return DimensionalModel(
        Warehouse(spark, lambda name: builders[name]()),
        find_attribute_conflicts(attributes),
    )


def resolve_attributes(facts: DataFrame) -> DataFrame:
    """Resolve each plant and complex attribute to its most frequent value; ties go to the smallest.

    Returns one row per `kind` and `subject`, with the selected value (`winner`), the number of
    distinct values (`n_values`) and, for a plant, its project. Null values are ignored.
    """
    attribute_structs = [
        struct(
            lit(kind).alias("kind"),
            col(subject).alias("subject"),
            col(attribute).alias("value"),
        )
        for kind, (subject, attribute) in ATTRIBUTES.items()
    ]
    sort_key = when(isnotnull("value"), struct(-col("votes"), "value"))
    return (
        facts.groupBy(CODE, PROJECT, COMPLEX, STATE, SUBSYSTEM)
        .count()
        .select(inline(array(*attribute_structs)), PROJECT, "count")
        .groupBy("kind", "subject", "value")
        .agg(F.sum("count").alias("votes"), F.min(PROJECT).alias(PROJECT))
        .groupBy("kind", "subject")
        .agg(
            F.min(sort_key)["value"].alias("winner"),
            count("value").alias("n_values"),
            F.min(PROJECT).alias(PROJECT),
        )
    )


def find_attribute_conflicts(attributes: DataFrame) -> DataFrame:
    """Filter value counts per `kind` and `subject` to non-null subjects with multiple values."""
    conflicts = filter_not_null(attributes, "subject").filter("n_values > 1")
    return conflicts.select("kind", "subject", "n_values")


def build_time_dimension(df: DataFrame) -> DataFrame:
    """Return one row per distinct minute in `df`, with its time key and calendar parts."""
    timestamps = filter_not_null(df, INSTANT).select(INSTANT).distinct()
    time_keys = timestamps.select(time_key(INSTANT).alias(TIME_ID)).distinct()
    return time_keys.withColumn(
        MINUTE_TIMESTAMP, time_key_to_timestamp(TIME_ID)
    ).withColumns(calendar_parts(MINUTE_TIMESTAMP))


def build_generation_fact(facts: DataFrame, plants: DataFrame) -> DataFrame:
    """Return one fact row per analytic row, with its time key, plant key and three measures."""
    return facts.join(plants.select(CODE, col(PLANT_ID).alias(PLANT_FK)), CODE).select(
        time_key(INSTANT).alias(TIME_FK), PLANT_FK, WIND, ESTIMATED, VERIFIED
    )


def build_restriction_fact(facts: DataFrame, complexes: DataFrame) -> DataFrame:
    """Return each complex's restriction values per minute, deduplicated across its plants."""
    keyed_df = _with_complex_key(facts, complexes).withColumn(
        TIME_FK, time_key(INSTANT)
    )
    return keyed_df.select(
        TIME_FK,
        COMPLEX_FK,
        LIMITED_GENERATION,
        REFERENCE_GENERATION,
        RESTRICTION_REASON,
    ).distinct()


def number_plants(plants: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Add the plant surrogate key.

    A project's new keys are consecutive, so its reports can skip other projects' facts.
    """
    return _assign_surrogate_keys(plants, [PROJECT, CODE], PLANT_ID, known)


def number_complexes(complexes: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Add the complex surrogate key."""
    return _assign_surrogate_keys(complexes, [COMPLEX], COMPLEX_ID, known)


def join_plant_dimension(df: DataFrame, plants: DataFrame) -> DataFrame:
    """Join on the plant foreign key to `plants`, any table with the plant dimension's key."""
    return df.join(plants, col(PLANT_FK) == col(PLANT_ID))


def join_complex_dimension(df: DataFrame, complexes: DataFrame) -> DataFrame:
    """Join to the complex dimension on the complex foreign key."""
    return df.join(complexes, col(COMPLEX_FK) == col(COMPLEX_ID))


def _build_complex_dimension(
    attributes: DataFrame, known: DataFrame | None
) -> DataFrame:
    def resolved_value(kind: str) -> Column:
        return F.max(when(col("kind") == kind, col("winner"))).alias(
            ATTRIBUTES[kind][1]
        )

    complexes = (
        attributes.filter(col("kind") != "plant_complexes")
        .groupBy(col("subject").alias(COMPLEX))
        .agg(resolved_value("complex_states"), resolved_value("complex_subsystems"))
    )
    return number_complexes(complexes, known)


def _build_plant_dimension(attributes: DataFrame, known: DataFrame | None) -> DataFrame:
    plants = attributes.filter(col("kind") == "plant_complexes").select(
        col("subject").alias(CODE), PROJECT, col("winner").alias(COMPLEX)
    )
    return number_plants(plants, known)


def _assign_surrogate_keys(
    df: DataFrame, order_by: list[str], key_col: str, known: DataFrame | None
) -> DataFrame:
    """Assign surrogate keys in `order_by` order, reusing existing keys from `known`.

    The last column of `order_by` is the natural key.
    """
    if known is None:
        return add_row_numbers(df, order_by, key_col)
    natural_key = order_by[-1]
    max_key = known.agg(F.max(key_col)).first()[0] or 0
    existing_df = null_safe_join(
        df, known.select(natural_key, col(key_col).cast("long")), [natural_key], "inner"
    )
    new_df = null_safe_join(df, known.select(natural_key), [natural_key], "left_anti")
    return materialize(
        add_row_numbers(new_df, order_by, key_col, max_key + 1).unionByName(
            existing_df
        ),
        key_col,
    )


def _with_complex_key(df: DataFrame, complexes: DataFrame) -> DataFrame:
    key_lookup = complexes.select(COMPLEX, col(COMPLEX_ID).alias(COMPLEX_FK))
    return null_safe_join(df, key_lookup, [COMPLEX], "inner").drop(COMPLEX)
