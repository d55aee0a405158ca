"""Add name keys to feed rows, normalising each distinct name once instead of once per row."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from windlake.functions.names import name_key
from windlake.operators.frames import null_safe_join, union_all, filter_not_null
from windlake.schema import COMPLEX, COMPLEX_NAME, INSTANT, NAME_KEY, VERIFIED
from windlake.sources.scratch import materialize

_SPELLING = "_spelling"
_HAS_PLANTS = "_has_plants"


def build_name_key_lookup(*feeds: DataFrame) -> DataFrame:
    """Map each distinct complex name in the plant or complex feeds to its name key.

    Only the name columns are read.
    """
    names = union_all(
        df.select(
            _complex_name_column(df).alias(_SPELLING),
            lit(_is_plant_feed(df)).alias(_HAS_PLANTS),
        )
        for df in feeds
    )
    distinct_names = names.groupBy(_SPELLING).agg(F.max(_HAS_PLANTS).alias(_HAS_PLANTS))
    return distinct_names.withColumn(NAME_KEY, name_key(_SPELLING))


@dataclass(frozen=True)
class NameKeys:
    """Looks up name keys in a table from `build_name_key_lookup`.

    The table should be materialized or cached, so that Spark knows its size and broadcasts it only
    when it is small.
    """

    spellings: DataFrame

    @classmethod
    def of(cls, *feeds: DataFrame) -> "NameKeys":
        """Build the lookup table for these feeds and materialize it in scratch space."""
        return cls(materialize(build_name_key_lookup(*feeds), "name-keys"))

    def attach(self, df: DataFrame) -> DataFrame:
        """Add `name_key` to rows from the lookup's source feeds. A null name gets a null key."""
        keyed_df = df.join(
            self.spellings, _complex_name_column(df) == col(_SPELLING), "left"
        )
        return keyed_df.drop(_SPELLING, _HAS_PLANTS)

    def matchable(self, df: DataFrame) -> DataFrame:
        """Add `name_key` and drop rows with a null name key or timestamp."""
        return filter_not_null(self.attach(df), NAME_KEY, INSTANT)

    def hosts(self, complexes: DataFrame) -> DataFrame:
        """Return the complex rows whose name key appears in the plant rows (null-safe match)."""
        plant_name_keys = self.spellings.filter(_HAS_PLANTS).select(NAME_KEY)
        matched_names = null_safe_join(
            self.spellings, plant_name_keys, [NAME_KEY], "left_semi"
        )
        return complexes.join(
            matched_names,
            _complex_name_column(complexes).eqNullSafe(col(_SPELLING)),
            "left_semi",
        )


def _is_plant_feed(df: DataFrame) -> bool:
    # Plant files may include the complex feed's name column as an extra column.
    return VERIFIED in df.columns or COMPLEX_NAME not in df.columns


def _complex_name_column(df: DataFrame) -> Column:
    return col(COMPLEX if _is_plant_feed(df) else COMPLEX_NAME)
