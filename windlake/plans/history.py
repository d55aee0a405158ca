"""Track each plant's complex membership over time (SCD Type 2)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from windlake.operators.cleaning import get_keyed_readings
from windlake.operators.name_keys import NameKeys
from windlake.operators.numbering import add_row_numbers
from windlake.operators.timeline import find_change_points, slot_no
from windlake.schema import CORE_CODE, INSTANT, NAME_KEY


def build_membership_history(plants: DataFrame) -> DataFrame:
    """Build one numbered version per plant and continuous membership, from the raw plant feed.

    A version is valid until the plant first appears with a different name key; gaps in the data do
    not close it. If rows with the same timestamp conflict, the smallest name key is used.
    """
    memberships = (
        NameKeys.of(plants)
        .attach(get_keyed_readings(plants))
        .filter(col(NAME_KEY) != "")
        .groupBy(CORE_CODE, INSTANT)
        .agg(F.min(NAME_KEY).alias(NAME_KEY))
        .select("*", slot_no())
    )
    changes = find_change_points(
        memberships, [CORE_CODE], INSTANT, NAME_KEY, lambda prev: prev != col(NAME_KEY)
    )
    # A global row number gives both the version number and the next version. This avoids a
    # per-plant window, which would be skewed by a plant that changes complex at every timestamp.
    versions = add_row_numbers(
        changes.select(CORE_CODE, INSTANT, NAME_KEY), [CORE_CODE, INSTANT], "stay"
    )
    first_versions = versions.groupBy(CORE_CODE).agg(F.min("stay").alias("first_stay"))
    end_times = versions.select(
        CORE_CODE, (col("stay") - 1).alias("stay"), col(INSTANT).alias("valid_to")
    )
    return (
        versions.join(end_times, [CORE_CODE, "stay"], "left")
        .join(first_versions, CORE_CODE)
        .select(
            CORE_CODE,
            (col("stay") - col("first_stay") + 1).cast("int").alias("version_no"),
            NAME_KEY,
            col(INSTANT).alias("valid_from"),
            "valid_to",
        )
    )
