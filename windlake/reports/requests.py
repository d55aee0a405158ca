"""Process a table of report requests in a single batch job.

Each request gets a `status`, so an invalid request never fails the batch. In order of precedence:
`not_found` (no facts for the project), `bad_date`, `empty` (no facts in the period) or `ok`. Only
`ok` responses contain measures; the others return a single row of nulls.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, upper, when

from windlake.functions.instants import time_key_date_parts
from windlake.functions.measures import SLOT_HOURS, energy_mwh, total
from windlake.operators.frames import filter_not_null
from windlake.operators.modeling import join_plant_dimension
from windlake.operators.period_sums import SUBJECT, PeriodSums
from windlake.reports.bounds import with_key_bounds
from windlake.reports.generation import DAILY
from windlake.reports.restrictions import get_project_complexes
from windlake.schema import (
    COMPLEX_FK,
    COMPLEX_ID,
    LIMITED_GENERATION,
    LOST_MWH,
    PROJECT,
    RESTRICTION_REASON,
    RESTRICTED_HOURS,
    TIME_FK,
    TOTAL_MW,
    VERIFIED,
)
from windlake.sources.lake import Warehouse
from windlake.sources.scratch import create_literal_df, materialize

REQUEST_ID = "request_id"

_ALL_PROJECTS = ""


def build_generation_responses(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Process `generation` requests in bulk, matching `project_generation` for each request."""
    parsed_requests = _parse_requests(requests, "generation", upper("project_id"))
    plants = warehouse.plants.withColumnRenamed(PROJECT, SUBJECT)
    is_daily = col("agregacao").eqNullSafe(DAILY)
    date_parts = time_key_date_parts(TIME_FK)
    date_parts["dia"] = when(is_daily, date_parts["dia"])
    results = (
        PeriodSums(join_plant_dimension(warehouse.generation, plants), [VERIFIED])
        .covering(parsed_requests.filter("NOT bad_date"), is_daily)
        .withColumns(date_parts)
        .groupBy(REQUEST_ID, *date_parts)
        .agg(total(VERIFIED).alias(TOTAL_MW))
    )
    return _with_status(parsed_requests, plants, results)


def build_restriction_responses(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Process `restrictions` requests in bulk, matching `restrictions_by_reason` for each one."""
    all_projects = lit(_ALL_PROJECTS)
    parsed_requests = _parse_requests(
        requests, "restrictions", coalesce(upper("project_id"), all_projects)
    )
    project_complexes = get_project_complexes(warehouse).filter(
        col(PROJECT) != all_projects
    )
    project_complexes = project_complexes.toDF(SUBJECT, COMPLEX_FK)
    subject_complexes = project_complexes.union(
        warehouse.complexes.select(all_projects, COMPLEX_ID)
    )
    measures = {
        RESTRICTED_HOURS: lit(SLOT_HOURS),
        LOST_MWH: energy_mwh(LIMITED_GENERATION),
    }
    facts = filter_not_null(warehouse.restrictions, RESTRICTION_REASON).join(
        subject_complexes, COMPLEX_FK
    )
    results = (
        PeriodSums(
            facts.withColumns(measures), list(measures), groups=[RESTRICTION_REASON]
        )
        .covering(parsed_requests.filter("NOT bad_date"), by_day=lit(False))
        .groupBy(REQUEST_ID, RESTRICTION_REASON)
        .agg(*(total(measure).alias(measure) for measure in measures))
    )
    projects_with_facts = project_complexes.join(
        warehouse.restrictions.select(COMPLEX_FK).distinct(), COMPLEX_FK
    )
    all_projects_df = create_literal_df(
        warehouse.spark, [[_ALL_PROJECTS]], f"{SUBJECT} string"
    )
    return _with_status(
        parsed_requests,
        projects_with_facts.select(SUBJECT).union(all_projects_df),
        results,
    )


def _parse_requests(
    requests: DataFrame, report_type: str, subject: Column
) -> DataFrame:
    bounded_requests = with_key_bounds(
        requests.filter(col("report") == report_type), "start_date", "end_date"
    )
    parsed_requests = bounded_requests.select(
        REQUEST_ID,
        subject.alias(SUBJECT),
        "first_key",
        "last_key",
        "bad_date",
        "agregacao",
    )
    return materialize(parsed_requests, "questions")


def _with_status(
    requests: DataFrame, known_subjects: DataFrame, results: DataFrame
) -> DataFrame:
    subject_lookup = known_subjects.select(SUBJECT, lit(True).alias("found")).distinct()
    status = (
        when(isnull("found"), "not_found")
        .when(col("bad_date"), "bad_date")
        .when(isnull("answered"), "empty")
        .otherwise("ok")
    )
    return (
        requests.join(subject_lookup, SUBJECT, "left")
        .join(results.withColumn("answered", lit(True)), REQUEST_ID, "left")
        .select(REQUEST_ID, status.alias("status"), *results.drop(REQUEST_ID).columns)
    )
