"""Match readings to complex rows in a single shuffle that other steps can reuse.

A regular join hash-partitions rows by the join keys, which suits neither the deduplication before
it nor the partitioned write after it. Instead, both sides are unioned, range-partitioned and
matched with a window function.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    collect_list,
    inline_outer,
    isnull,
    monotonically_increasing_id,
    struct,
)

from windlake.functions.instants import month_label
from windlake.operators.cleaning import deduplicate_rows, fill_missing_measures
from windlake.operators.frames import range_partition, union_all
from windlake.schema import (
    INSTANT,
    LIMITED_GENERATION,
    YEAR_MONTH,
    RESTRICTION_REASON,
    REFERENCE_GENERATION,
    STATE,
)

COMPLEX_FEED_COLUMNS = (
    STATE,
    LIMITED_GENERATION,
    REFERENCE_GENERATION,
    RESTRICTION_REASON,
)
MATCHES = "_partners"

# Salt key that spreads null-timestamp readings across partitions, as the timestamp does for others.
UNDATED_PLANT = "_undated_plant"

_MATCH = "_partner"


def collect_matches(
    readings: DataFrame,
    complexes: DataFrame,
    join_keys: Sequence[str],
    extra_cols: Sequence[str] = (),
    has_repeats: bool = False,
) -> DataFrame:
    """Add a `MATCHES` array to each reading, holding the cleaned complex rows with the same keys.

    Keys are compared null-safely, and the result is range-partitioned by `join_keys`. With
    `has_repeats`, the readings are valid but raw rows, which are deduplicated and have their
    missing measures filled here.
    """
    match_struct = struct(*COMPLEX_FEED_COLUMNS, *extra_cols).alias(_MATCH)
    # Cleaned complex rows can be identical; a unique ID keeps deduplication from dropping them.
    row_id = monotonically_increasing_id().alias("_serial")
    combined_df = union_all(
        [readings, complexes.select(*join_keys, match_struct, row_id)]
    )
    combined_df = range_partition(combined_df, *join_keys, sized_by=readings)
    if has_repeats:
        combined_df = fill_missing_measures(deduplicate_rows(combined_df))
    matched_df = combined_df.withColumn(
        MATCHES, collect_list(_MATCH).over(window_by_keys(join_keys))
    )
    return matched_df.filter(isnull(_MATCH)).drop(_MATCH, "_serial")


def window_by_keys(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by `keys`, with the timestamp first because it sorts quickly."""
    return Window.partitionBy(*sorted(keys, key=lambda key: key != INSTANT))


def explode_matches(readings: DataFrame) -> DataFrame:
    """Explode `MATCHES` to one row per match and add `ano_mes`. Unmatched readings get nulls."""
    exploded_df = readings.drop(*COMPLEX_FEED_COLUMNS).select(
        "*", inline_outer(MATCHES)
    )
    return exploded_df.drop(MATCHES, UNDATED_PLANT).withColumn(
        YEAR_MONTH, month_label(INSTANT)
    )
