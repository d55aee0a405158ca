"""Daily aggregates updated incrementally from each batch, without rescanning earlier input."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from windlake.functions.instants import month_label
from windlake.operators.frames import cached
from windlake.schema import BATCH_NO, READING_DATE, YEAR_MONTH
from windlake.sources.tables import Table, get_partition_values


def upsert_totals(
    table: Table,
    batch_df: DataFrame,
    batch_id: int,
    keys: Sequence[str],
    aggregations: Mapping[str, Callable[[Column], Column]],
) -> None:
    """Upsert a batch's aggregates into a month-partitioned table with one row per `keys` and day.

    `aggregations` maps each measure to its aggregate function, such as sum or min. Each row stores
    the ID of the last batch that updated it, so a replayed batch is not counted twice.
    """
    agg_exprs = [agg_fn(col(name)).alias(name) for name, agg_fn in aggregations.items()]
    batch_totals_df = batch_df.groupBy(*keys, READING_DATE).agg(*agg_exprs)
    metadata_cols = {
        YEAR_MONTH: month_label(READING_DATE),
        BATCH_NO: lit(batch_id).cast("long"),
    }

    def merge_measure(name: str) -> Column:
        already_merged_value = F.max(when(col("_is_settled"), col(name)))
        return coalesce(already_merged_value, aggregations[name](col(name))).alias(name)

    with cached(batch_totals_df.withColumns(metadata_cols)) as updates_df:

        def merge_totals(existing_df: DataFrame) -> DataFrame:
            return (
                existing_df.withColumn("_is_settled", col(BATCH_NO) == batch_id)
                .unionByName(updates_df, allowMissingColumns=True)
                .groupBy(*keys, READING_DATE, YEAR_MONTH)
                .agg(*map(merge_measure, aggregations), F.max(BATCH_NO).alias(BATCH_NO))
            )

        table.update(
            merge_totals,
            updates_df.schema,
            get_partition_values(updates_df, YEAR_MONTH),
        )
