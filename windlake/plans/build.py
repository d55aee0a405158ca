"""The warehouse build: clean, scope, join and model, then audit.

Every stage after the first reads only the output of earlier stages and fully overwrites its own
tables. Stages can therefore run independently, and rerunning or resuming a build is idempotent.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, isnull, when

from windlake.errors import InvalidInputError
from windlake.operators.cleaning import repartition_by_series
from windlake.operators.joining import clean_portfolio_complexes
from windlake.operators.modeling import build_model
from windlake.operators.name_keys import NameKeys, build_name_key_lookup
from windlake.operators.scoping import (
    get_portfolio_assignments,
    get_raw_portfolio_rows,
    filter_portfolio_plants,
)
from windlake.periods import LATEST_MONTH
from windlake.plans.steps import (
    CleaningReport,
    JoinReport,
    ModelReport,
    store,
    write_analytic_table,
    write_clean_feed,
    write_model,
)
from windlake.quality.audit import COMPLETENESS_THRESHOLD, audit_warehouse
from windlake.schema import (
    CODE,
    COMPLEX,
    COMPLEX_FEED,
    FEEDS,
    INSTANT,
    PLANT_FEED,
    Feed,
)
from windlake.session import run_in_parallel
from windlake.sources.csv_files import consolidate_csv_files
from windlake.sources.lake import (
    ANALYTIC,
    CLEAN_COMPLEXES,
    CLEAN_PLANTS,
    GENERATION_FACT,
    NAME_SPELLINGS,
    PORTFOLIO_COMPLEXES,
    PORTFOLIO_PLANTS,
    Lake,
)
from windlake.sources.registry import read_registry, require_unique_codes

logger = logging.getLogger(__name__)

STAGES = ("clean", "scope", "join", "model")
AUDIT_REPORT = "audit"

_CLEAN_TABLES = {PLANT_FEED: CLEAN_PLANTS, COMPLEX_FEED: CLEAN_COMPLEXES}


@dataclass(frozen=True)
class BuildReport:
    """The report of each executed stage, and the audit results for the finished warehouse."""

    stages: dict[str, Any]
    audit: DataFrame


def run_build(
    lake: Lake,
    threshold: float = COMPLETENESS_THRESHOLD,
    *,
    feeds: Mapping[Feed, DataFrame] | None = None,
    registry: DataFrame | None = None,
    first_stage: str = "clean",
    fresh_from: date = LATEST_MONTH,
    formats: Sequence[str] | None = None,
) -> BuildReport:
    """Build and audit the warehouse under a lake's root directory.

    Args:
        lake: The lake to build the warehouse in.
        threshold: The completeness percentage below which the audit flags a project.
        feeds: The typed raw feeds. Defaults to reading the lake's CSV files.
        registry: The owner's plant registry. Defaults to reading the lake's registry file.
        first_stage: The stage to resume from; earlier stages must have written their tables.
        fresh_from: The date the data must reach to pass the freshness check.
        formats: The timestamp formats of the CSV files. Defaults to those of `parse_instant`.
    """
    if first_stage not in STAGES:
        raise InvalidInputError(
            f"Unknown stage {first_stage!r}; the stages are {STAGES}"
        )
    stages_to_run = STAGES[STAGES.index(first_stage) :]
    if registry is None and "scope" in stages_to_run:
        # Fail fast on a missing registry, before running the clean stage.
        registry = read_registry(lake.spark, lake.registry_file)
    stages: dict[str, Callable[[], Any]] = {
        "clean": partial(clean_stage, lake, feeds, formats),
        "scope": partial(scope_stage, lake, registry),
        "join": partial(join_stage, lake),
        "model": partial(model_stage, lake),
    }
    reports = {name: stages[name]() for name in stages_to_run}
    return BuildReport(reports, run_audit_stage(lake, threshold, fresh_from))


def clean_stage(
    lake: Lake,
    feeds: Mapping[Feed, DataFrame] | None = None,
    formats: Sequence[str] | None = None,
) -> dict[str, CleaningReport]:
    """Clean and write both feeds. If `feeds` is omitted, consolidate the lake's CSV files first."""

    def clean_feed(feed: Feed) -> tuple[str, CleaningReport]:
        if feeds is None:
            quarantine = lake.quarantine(feed.name)
            raw_df = consolidate_csv_files(
                lake.spark, lake.raw_folder(feed), feed, quarantine, formats
            )
        else:
            raw_df = feeds[feed]
        return feed.name, write_clean_feed(raw_df, lake.table(_CLEAN_TABLES[feed]))

    return dict(
        run_in_parallel(lake.spark, *(partial(clean_feed, feed) for feed in FEEDS))
    )


def scope_stage(lake: Lake, registry: DataFrame | None = None) -> dict[str, int]:
    """Filter the clean feeds to the portfolio's plants and their complexes, and write both."""
    plants = lake.table(CLEAN_PLANTS).read()
    complexes = lake.table(CLEAN_COMPLEXES).read()
    if registry is None:
        registry = read_registry(lake.spark, lake.registry_file)
    require_unique_codes(registry)
    plants_table = lake.table(PORTFOLIO_PLANTS)
    complexes_table = lake.table(PORTFOLIO_COMPLEXES)
    lookup_table = lake.table(NAME_SPELLINGS)

    def write_complexes() -> int:
        assignments = filter_portfolio_plants(
            plants.select(CODE, COMPLEX).distinct(), registry
        )
        lookup_table.replace(build_name_key_lookup(assignments, complexes))
        return store(NameKeys(lookup_table.read()).hosts(complexes), complexes_table)

    n_complex_rows, n_plant_rows = run_in_parallel(
        lake.spark,
        write_complexes,
        lambda: store(filter_portfolio_plants(plants, registry), plants_table),
    )
    return {plants_table.name: n_plant_rows, complexes_table.name: n_complex_rows}


def join_stage(lake: Lake) -> JoinReport:
    """Write the analytic table, partitioned by project and month."""
    return write_analytic_table(*read_scoped_tables(lake), lake.table(ANALYTIC))


def read_scoped_tables(lake: Lake) -> tuple[DataFrame, DataFrame]:
    """Read the scope stage's plant and complex tables, adding name keys from its lookup table."""
    name_keys = NameKeys(lake.table(NAME_SPELLINGS).read())
    plants_table = lake.table(PORTFOLIO_PLANTS)
    complexes_table = lake.table(PORTFOLIO_COMPLEXES)
    return name_keys.attach(plants_table.read()), name_keys.attach(
        complexes_table.read()
    )


def model_stage(lake: Lake) -> ModelReport:
    """Write the three dimension tables and two fact tables."""
    analytic_df = lake.read_analytic()
    model, n_undated = run_in_parallel(
        lake.spark,
        lambda: build_model(analytic_df),
        analytic_df.filter(isnull(INSTANT)).count,
    )
    if n_undated:
        logger.warning(
            "%d rows have no instant and stay out of the warehouse", n_undated
        )
    # Generation facts come from the analytic table, already partitioned by project and month.
    return replace(
        write_model(model, lake, prearranged=[GENERATION_FACT]), n_undated=n_undated
    )


def run_audit_stage(lake: Lake, threshold: float, fresh_from: date) -> DataFrame:
    """Audit the stored warehouse and write the findings. Failed checks do not fail the job."""
    report_table = lake.report(AUDIT_REPORT)
    findings = audit_warehouse(lake.warehouse(), threshold, fresh_from)
    failed_check = when(~col("passed"), col("check_name"))
    failure_metrics = report_table.replace(
        findings, n=count(failed_check), kinds=collect_set(failed_check)
    )
    if failure_metrics["n"]:
        check_names = ", ".join(sorted(failure_metrics["kinds"]))
        logger.warning(
            "%d checks failed (%s); see %s",
            failure_metrics["n"],
            check_names,
            report_table.path,
        )
    return report_table.read()


def refresh_analytic(
    lake: Lake, feeds: Mapping[Feed, DataFrame], registry: DataFrame
) -> JoinReport:
    """Rebuild only the analytic table from the raw feeds, without cleaning other owners' rows.

    The table is fully overwritten, so months no longer in the feeds leave no stale partitions.
    """
    require_unique_codes(registry)
    plants = feeds[PLANT_FEED]
    complexes = feeds[COMPLEX_FEED]
    name_keys = NameKeys.of(get_portfolio_assignments(plants, registry), complexes)
    raw_readings = name_keys.attach(get_raw_portfolio_rows(plants, registry))
    portfolio_complexes = clean_portfolio_complexes(
        repartition_by_series(complexes), name_keys
    )
    return write_analytic_table(
        raw_readings, portfolio_complexes, lake.table(ANALYTIC), has_repeats=True
    )
