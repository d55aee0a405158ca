"""Join plant readings to the restrictions on their complex."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    dayofmonth,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    trunc,
    when,
)

from windlake.functions.instants import month_label
from windlake.operators.cleaning import (
    repartition_by_series,
    clean,
    deduplicate_rows,
    normalize_feed_rows,
    get_valid_readings,
    with_core,
)
from windlake.operators.frames import (
    range_partition,
    null_safe_join,
    union_all,
    filter_not_null,
)
from windlake.operators.name_keys import NameKeys
from windlake.operators.partners import (
    COMPLEX_FEED_COLUMNS,
    UNDATED_PLANT,
    collect_matches,
    explode_matches,
)
from windlake.operators.scoping import (
    get_portfolio_assignments,
    get_clean_portfolio_rows,
    get_raw_portfolio_rows,
    filter_portfolio_plants,
)
from windlake.schema import (
    CODE,
    COMPLEX,
    CORE_CODE,
    INSTANT,
    LIMITED_GENERATION,
    YEAR_MONTH,
    NAME_KEY,
    PROJECT,
    RESTRICTION_REASON,
)
from windlake.sources.scratch import materialize

# The timestamp comes first because names share long prefixes, which makes them slow to sort by.
JOIN_KEYS = [INSTANT, NAME_KEY]
RESTRICTED = "restricted"

# Readings with the same values for these keys share an analytic table partition and their matches.
PARTITION_JOIN_KEYS = [PROJECT, INSTANT, COMPLEX, UNDATED_PLANT]

# A complex's undated readings all share one join key, so salt them over this many buckets.
_UNDATED_SALT_BUCKETS = 64


def join_restrictions(
    portfolio: DataFrame, complexes: DataFrame, *extra_columns: str
) -> DataFrame:
    """Left-join readings to clean complex rows on name key and timestamp, and add `ano_mes`.

    Both sides must have `name_key`. The join is null-safe, and unmatched readings are kept with
    nulls. The timestamp in the join key prevents skew, even for the largest complex. Undated
    readings are salted instead, and only undated complex rows are replicated across the salts.
    `extra_columns` are additional columns to include from `complexes`.
    """
    complex_rows = complexes.select(*JOIN_KEYS, *COMPLEX_FEED_COLUMNS, *extra_columns)
    readings, complex_rows = _salt_undated_rows(
        portfolio.drop(*COMPLEX_FEED_COLUMNS), complex_rows
    )
    joined = null_safe_join(readings, complex_rows, [*JOIN_KEYS, "_salt"], "left")
    return joined.drop(NAME_KEY, "_salt").withColumn(YEAR_MONTH, month_label(INSTANT))


def with_complex_matches(
    portfolio: DataFrame,
    complexes: DataFrame,
    *extra_columns: str,
    has_repeats: bool = False
) -> DataFrame:
    """Run `collect_matches` by project and time, so the result can be written without reshuffling.

    The matches are the same as in `join_restrictions`. Complex rows are replicated to the
    partitions whose readings may need them, so the two sides are joined in a single shuffle.
    """
    readings = portfolio.withColumn(UNDATED_PLANT, when(isnull(INSTANT), col(CODE)))
    candidates = _replicate_to_partitions(
        complexes.select(*JOIN_KEYS, *COMPLEX_FEED_COLUMNS, *extra_columns), readings
    )
    return collect_matches(
        readings.drop(NAME_KEY),
        candidates,
        PARTITION_JOIN_KEYS,
        extra_columns,
        has_repeats,
    )


def find_duplicate_join_keys(complexes: DataFrame) -> DataFrame:
    """Return the join keys shared by multiple complex rows, with the row count as `partners`."""
    return (
        complexes.groupBy(*JOIN_KEYS)
        .agg(count("*").alias("partners"))
        .filter("partners > 1")
    )


def replicate_per_match(portfolio: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Replicate each reading per match, like `join_restrictions` but without adding its columns.

    A reading with zero or one match yields one row either way, so only the keys from
    `find_duplicate_join_keys` are joined. They are a small fraction of the complex feed.
    """
    joined = null_safe_join(portfolio, duplicate_keys, JOIN_KEYS, "left")
    copies = explode(sequence(lit(1), coalesce("partners", lit(1))))
    return joined.withColumn("_copy", copies).drop(NAME_KEY, "partners", "_copy")


def build_analytic_rows(
    plants: DataFrame, complexes: DataFrame, registry: DataFrame
) -> DataFrame:
    """Build the analytic table rows directly from the raw feeds.

    The result is the same as `join_restrictions`, but readings are cleaned and joined in a single
    shuffle.
    """
    name_keys = NameKeys.of(get_portfolio_assignments(plants, registry), complexes)
    raw_readings = name_keys.attach(
        normalize_feed_rows(get_raw_portfolio_rows(plants, registry))
    )
    salted_inputs = _salt_undated_rows(
        raw_readings,
        clean_portfolio_complexes(repartition_by_series(complexes), name_keys),
    )
    readings = collect_matches(
        *salted_inputs, [NAME_KEY, INSTANT, "_salt"], has_repeats=True
    )
    return explode_matches(readings).drop(NAME_KEY, "_salt")


def prepare_join_inputs(
    plants: DataFrame, complexes: DataFrame, registry: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the portfolio rows and the clean complex rows they may match, both with `name_key`.

    Other owners' plants and complexes are dropped before the first shuffle.
    """
    name_keys = NameKeys.of(get_portfolio_assignments(plants, registry), complexes)
    return name_keys.attach(
        get_clean_portfolio_rows(plants, registry)
    ), clean_portfolio_complexes(complexes, name_keys)


def clean_portfolio_complexes(complexes: DataFrame, name_keys: NameKeys) -> DataFrame:
    """Clean the rows of complexes that contain a plant in `name_keys`, and add `name_key`."""
    return name_keys.attach(clean(name_keys.hosts(complexes)))


def is_unmatched() -> Column:
    """Return whether an analytic row has no matching complex row.

    Cleaning fills null limits, so a null limit can only come from an unmatched row.
    """
    return isnull(LIMITED_GENERATION)


def get_restriction_rows(complexes: DataFrame, name_keys: NameKeys) -> DataFrame:
    """Return the clean complex rows that have a name, timestamp and reason, with `name_key`."""
    return name_keys.matchable(clean(filter_not_null(complexes, RESTRICTION_REASON)))


def flag_restricted_readings(
    plants: DataFrame, complexes: DataFrame, registry: DataFrame | None = None
) -> DataFrame:
    """Return distinct valid readings, with `restricted` set if their complex was restricted then.

    If `registry` is given, only its plants' readings are kept, each with its project. Readings and
    restrictions are unioned and range-partitioned by complex and time in a single shuffle.
    """
    name_keys = NameKeys.of(plants, complexes)
    if registry is not None:
        plants = filter_portfolio_plants(plants, registry)
    restrictions = name_keys.matchable(
        filter_not_null(complexes, RESTRICTION_REASON)
    ).select(*JOIN_KEYS)
    combined = union_all(
        [name_keys.attach(get_valid_readings(plants)).drop(CORE_CODE), restrictions]
    )
    combined = deduplicate_rows(range_partition(combined, NAME_KEY, INSTANT))
    # Valid readings always have a plant code, so a row with a null code is a restriction.
    flagged = combined.withColumn(
        RESTRICTED, F.max(isnull(CODE)).over(Window.partitionBy(JOIN_KEYS))
    )
    return with_core(filter_not_null(flagged, CODE))


def get_unrestricted_readings(
    plants: DataFrame, complexes: DataFrame, registry: DataFrame | None = None
) -> DataFrame:
    """Return the rows of `flag_restricted_readings` where `restricted` is false."""
    return flag_restricted_readings(plants, complexes, registry).filter(
        ~col(RESTRICTED)
    )


def _replicate_to_partitions(complexes: DataFrame, readings: DataFrame) -> DataFrame:
    """Replicate complex rows to the `PARTITION_JOIN_KEYS` of readings with their name key and day.

    The lookup table stays small: one row per partition and complex, with a bitmask of days.
    """
    month = trunc(INSTANT, "month").alias("_month")
    day = coalesce(dayofmonth(INSTANT), lit(0))
    day_mask = bit_or(call_function("shiftleft", lit(1).cast("long"), day)).alias(
        "_days"
    )
    partition_lookup = readings.groupBy(
        PROJECT, COMPLEX, UNDATED_PLANT, NAME_KEY, month
    ).agg(day_mask)
    partition_lookup = materialize(partition_lookup, "folder-complexes")
    replicated = null_safe_join(
        complexes.select("*", month), partition_lookup, [NAME_KEY, "_month"], "inner"
    )
    return replicated.filter(bit_get("_days", day) == 1).drop("_month", "_days")


def _salt_undated_rows(
    readings: DataFrame, complexes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add `_salt` to both sides of the join to avoid skew on null timestamps.

    Each undated reading is hashed to one bucket; undated complex rows are replicated to all.
    """
    n_salts = when(isnull(INSTANT), _UNDATED_SALT_BUCKETS).otherwise(1)
    salt = when(isnull(INSTANT), pmod(F.hash(*readings.columns), _UNDATED_SALT_BUCKETS))
    all_salts = explode(sequence(lit(0), n_salts - 1))
    return readings.withColumn("_salt", salt.otherwise(0)), complexes.withColumn(
        "_salt", all_salts
    )
