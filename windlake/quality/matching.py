"""Join quality and reconciliation checks across the plant feed, complex feed and registry."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    lpad,
    struct,
    try_divide,
    when,
)

from windlake.functions.instants import truncate_to_day, time_key
from windlake.functions.measures import rounded_percent, total_energy_mwh
from windlake.functions.names import name_key, plant_core
from windlake.operators.cleaning import replace_nan_with_null
from windlake.operators.frames import null_safe_join, union_all, filter_not_null
from windlake.operators.joining import JOIN_KEYS, prepare_join_inputs
from windlake.operators.modeling import find_attribute_conflicts
from windlake.operators.name_keys import NameKeys
from windlake.operators.scoping import (
    get_portfolio_assignments,
    get_raw_portfolio_rows,
    build_project_lookup,
)
from windlake.operators.similarity import fuzzy_join
from windlake.schema import (
    CODE,
    COMPLEX,
    COMPLEX_FEED,
    CORE_CODE,
    READING_DATE,
    ESTIMATED,
    INSTANT,
    NAME_KEY,
    PLANT_FEED,
    PROJECT,
    REFERENCE_GENERATION,
    STATE,
    SUBSYSTEM,
    Feed,
)
from windlake.sources.scratch import materialize


def audit_join_cardinality(
    plants: DataFrame, complexes: DataFrame, registry: DataFrame
) -> DataFrame:
    """Measure fan-out and unmatched rows when joining portfolio readings to the complex feed.

    Both sides are counted per join key and the counts multiplied, so the audit stays cheap even
    when the join itself would explode.
    """
    portfolio, complex_readings = prepare_join_inputs(plants, complexes, registry)
    key_counts = null_safe_join(
        portfolio.groupBy(*JOIN_KEYS).agg(count("*").alias("readings")),
        complex_readings.groupBy(*JOIN_KEYS).agg(count("*").alias("partners")),
        JOIN_KEYS,
        "left",
    )
    n_readings = col("readings")
    totals = key_counts.agg(
        F.sum(n_readings).alias("rows_before"),
        F.sum(n_readings * coalesce("partners", lit(1))).alias("rows_after"),
        F.sum(when(isnull("partners"), n_readings)).alias("unmatched"),
    )
    return totals.fillna(0).select(
        "rows_before",
        "rows_after",
        (col("rows_before") != col("rows_after")).alias("fan_out"),
        "unmatched",
        rounded_percent("unmatched", "rows_after").alias("unmatched_pct"),
    )


def find_dimension_conflicts(
    plants: DataFrame, complexes: DataFrame, registry: DataFrame
) -> DataFrame:
    """Find plants, complexes and time keys with conflicting values for a dimension attribute.

    Only distinct counts are needed, so each feed is deduplicated on names and timestamps before
    the join.
    """
    name_keys = NameKeys.of(plants, complexes)
    timestamped = filter_not_null(plants, INSTANT)
    assignments = get_portfolio_assignments(timestamped, registry)
    complex_timestamps = name_keys.attach(
        get_raw_portfolio_rows(timestamped, registry)
    ).select(*JOIN_KEYS, COMPLEX)
    complex_timestamps = materialize(complex_timestamps.distinct(), "named-instants")
    states = (
        name_keys.matchable(filter_not_null(complexes, STATE))
        .select(*JOIN_KEYS, STATE)
        .distinct()
    )

    def count_distinct_values(
        kind: str, df: DataFrame, key_column: Column | str, value_column: str
    ) -> DataFrame:
        pairs = df.select(key_column, value_column).toDF("subject", "value")
        counts = pairs.groupBy("subject").agg(count_distinct("value").alias("n_values"))
        return counts.withColumn("kind", lit(kind))

    padded_time_key = lpad(time_key(INSTANT).cast("string"), 12, "0")
    distinct_counts = [
        count_distinct_values("plant_complexes", assignments, CODE, COMPLEX),
        count_distinct_values(
            "complex_states", complex_timestamps.join(states, JOIN_KEYS), COMPLEX, STATE
        ),
        count_distinct_values("complex_subsystems", assignments, COMPLEX, SUBSYSTEM),
        count_distinct_values("time_key", complex_timestamps, padded_time_key, INSTANT),
    ]
    return find_attribute_conflicts(union_all(distinct_counts))


def count_name_spellings(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count rows per feed and complex name spelling, add the name key, and materialize."""
    spellings = union_all(
        filter_not_null(raw, feed.name_column)
        .groupBy(lit(feed.name).alias("feed"), col(feed.name_column).alias("raw_name"))
        .agg(count("*").alias("n_rows"))
        for feed, raw in feeds.items()
    )
    keyed_spellings = spellings.select(
        "feed", "raw_name", name_key("raw_name").alias(NAME_KEY), "n_rows"
    )
    return materialize(keyed_spellings, "spellings")


def build_name_crosswalk(spellings: DataFrame) -> DataFrame:
    """Flag each row from `count_name_spellings` with whether its key exists in the other feed."""
    in_both_feeds = (F.min("feed") != F.max("feed")).alias("in_other_feed")
    key_flags = spellings.groupBy(NAME_KEY).agg(in_both_feeds)
    return spellings.join(key_flags, NAME_KEY).select(
        *spellings.columns, "in_other_feed"
    )


def suggest_name_matches(spellings: DataFrame) -> DataFrame:
    """Suggest the closest plant feed key (edit distance <= 2) for each unmatched complex key."""
    non_empty = spellings.filter(col(NAME_KEY) != "")
    plant_feed_keys = (
        non_empty.filter(col("feed") == PLANT_FEED.name).select(NAME_KEY).distinct()
    )
    unmatched_keys = (
        non_empty.filter(col("feed") == COMPLEX_FEED.name)
        .join(plant_feed_keys, NAME_KEY, "left_anti")
        .groupBy(NAME_KEY)
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    best_matches = (
        fuzzy_join(
            unmatched_keys,
            NAME_KEY,
            plant_feed_keys.toDF("suggested_key"),
            "suggested_key",
        )
        .groupBy(NAME_KEY)
        .agg(F.min(struct("edit_distance", "suggested_key")).alias("nearest"))
    )
    return unmatched_keys.join(best_matches, NAME_KEY, "left").select(
        NAME_KEY, "n_rows", "nearest.suggested_key", "nearest.edit_distance"
    )


def classify_registry_status(plants: DataFrame, registry: DataFrame) -> DataFrame:
    """Classify each core code as `reporting`, `silent` or `unregistered`, or `no_core` if null."""
    feed_stats = (
        plants.groupBy(CODE)
        .agg(count("*").alias("n_rows"), F.max(INSTANT).alias("last_seen"))
        .groupBy(plant_core(CODE).alias(CORE_CODE))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count(CODE).alias("n_codes"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    status = (
        when(isnull(CORE_CODE), "no_core")
        .when(isnull(PROJECT), "unregistered")
        .when(isnull("n_rows"), "silent")
        .otherwise("reporting")
    )
    return (
        feed_stats.join(build_project_lookup(registry), CORE_CODE, "full")
        .select(
            CORE_CODE, PROJECT, status.alias("status"), "n_rows", "n_codes", "last_seen"
        )
        .fillna(0)
    )


def reconcile_estimates_with_reference(
    plants: DataFrame, complexes: DataFrame
) -> DataFrame:
    """Compare summed plant estimates with the reference generation per complex and day.

    Only timestamps with a value in both feeds are included. Duplicates resolve to the maximum.
    """
    name_keys = NameKeys.of(plants, complexes)
    estimates = (
        name_keys.matchable(
            filter_not_null(replace_nan_with_null(plants), CODE, ESTIMATED)
        )
        .groupBy(*JOIN_KEYS, CODE)
        .agg(F.max(ESTIMATED).alias(ESTIMATED))
        .groupBy(*JOIN_KEYS)
        .agg(F.sum(ESTIMATED).alias(ESTIMATED))
    )
    references = (
        name_keys.matchable(
            filter_not_null(replace_nan_with_null(complexes), REFERENCE_GENERATION)
        )
        .groupBy(*JOIN_KEYS)
        .agg(F.max(REFERENCE_GENERATION).alias(REFERENCE_GENERATION))
    )
    return (
        estimates.join(references, JOIN_KEYS)
        .groupBy(NAME_KEY, truncate_to_day(INSTANT).alias(READING_DATE))
        .agg(
            count("*").alias("n_instants"),
            total_energy_mwh(ESTIMATED).alias("plants_mwh"),
            total_energy_mwh(REFERENCE_GENERATION).alias("reference_mwh"),
        )
        .withColumn("ratio", try_divide("plants_mwh", "reference_mwh"))
    )
