"""The steps of a warehouse build. Each writes its output and returns metrics about it.

Metrics are observed during the writes, so reporting needs no second pass over the data.
"""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, isnull, when

from windlake.operators.cleaning import (
    DUPLICATE_COUNT,
    repartition_by_series,
    clean_counted,
    build_cleaning_metrics,
    deduplicate_with_counts,
)
from windlake.operators.joining import is_unmatched, with_complex_matches
from windlake.operators.modeling import DimensionalModel
from windlake.operators.partners import explode_matches
from windlake.session import run_in_parallel
from windlake.sources.lake import WAREHOUSE_TABLES, Lake, Warehouse
from windlake.sources.tables import Table

logger = logging.getLogger(__name__)

CONFLICTS_REPORT = "dimension_conflicts"


@dataclass(frozen=True)
class CleaningReport:
    """Row counts from cleaning, and each column's null percentage in the raw rows."""

    rows_in: int
    duplicates: int
    invalid: int
    rows_out: int
    null_pct: dict[str, float]


@dataclass(frozen=True)
class JoinReport:
    """Row counts before and after joining readings to the complex feed, and the unmatched count."""

    rows_before: int
    rows_after: int
    unmatched: int

    @property
    def fan_out(self) -> bool:
        return self.rows_after != self.rows_before

    @property
    def unmatched_pct(self) -> float | None:
        return _percentage(self.unmatched, self.rows_after)


@dataclass(frozen=True)
class ModelReport:
    """Counts of rows per table, conflicting dimension values and rows with a null timestamp."""

    n_rows: dict[str, int]
    n_conflicts: int
    n_undated: int = 0


def store(rows: DataFrame, table: Table) -> int:
    """Overwrite a table and return the number of rows written."""
    n_rows = table.replace(rows, n_rows=F.count("*"))["n_rows"]
    logger.info("%s: stored %d rows", table.name, n_rows)
    return n_rows


def write_clean_feed(raw_df: DataFrame, table: Table) -> CleaningReport:
    """Clean a feed and write it to `table`."""
    deduped_df = deduplicate_with_counts(repartition_by_series(raw_df))
    columns = [column for column in deduped_df.columns if column != DUPLICATE_COUNT]
    null_counts_expr = array(
        *(F.sum(when(isnull(column), col(DUPLICATE_COUNT))) for column in columns)
    )
    observation = Observation()
    deduped_df = deduped_df.observe(
        observation,
        null_counts_expr.alias("nulls"),
        *build_cleaning_metrics(deduped_df),
    )
    table.replace(clean_counted(deduped_df))

    metrics = observation.get
    null_counts = zip(columns, metrics.pop("nulls"), strict=True)
    null_pct = {
        column: _percentage(count, metrics["rows_in"])
        for column, count in null_counts
        if count
    }
    report = CleaningReport(**metrics, null_pct=null_pct)
    logger.info("%s: %s", table.name, report)
    return report


def write_analytic_table(
    portfolio: DataFrame, complexes: DataFrame, table: Table, has_repeats: bool = False
) -> JoinReport:
    """Join portfolio rows to clean complex rows via `with_complex_matches` and write the result."""
    observation = Observation()
    matched_df = with_complex_matches(portfolio, complexes, has_repeats=has_repeats)
    joined_df = explode_matches(
        matched_df.observe(observation, F.count("*").alias("n"))
    )
    metrics = {"rows_after": F.count("*"), "unmatched": count_if(is_unmatched())}
    counts = table.prearranged().replace(joined_df, **metrics)
    # Spark prunes an empty join side from the plan, along with its observation.
    rows_before = observation.get["n"] if counts["rows_after"] else 0
    report = JoinReport(rows_before, **counts)
    if report.fan_out:
        logger.warning(
            "The join multiplied %d readings into %d", rows_before, report.rows_after
        )
    logger.info(
        "%s: %d rows (%s%%) unmatched",
        table.name,
        report.unmatched,
        report.unmatched_pct,
    )
    return report


def store_table(
    warehouse: Warehouse, lake: Lake, name: str, prearranged: bool = False
) -> int:
    """Write one warehouse table to the lake and return its row count."""
    table = lake.table(name)
    return store(
        warehouse.as_stored(name), table.prearranged() if prearranged else table
    )


def write_model(
    model: DimensionalModel,
    lake: Lake,
    table_names: Sequence[str] = WAREHOUSE_TABLES,
    prearranged: Collection[str] = (),
) -> ModelReport:
    """Write the warehouse tables and the dimension conflicts report in parallel.

    Tables in `prearranged` are already clustered by output partition and are not shuffled again.
    """
    *n_rows, n_conflicts = run_in_parallel(
        lake.spark,
        *(
            partial(store_table, model.warehouse, lake, name, name in prearranged)
            for name in table_names
        ),
        lambda: store(model.conflicts, lake.report(CONFLICTS_REPORT)),
    )
    if n_conflicts:
        logger.warning(
            "Facts disagree on %d dimension values; the most frequent won", n_conflicts
        )
    return ModelReport(dict(zip(table_names, n_rows, strict=True)), n_conflicts)


def _percentage(numerator: int, denominator: int) -> float | None:
    return round(100 * numerator / denominator, 2) if denominator else None
