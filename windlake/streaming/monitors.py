"""Streaming jobs that monitor the feeds for rule violations, curtailment and stale plants.

Each takes raw streams and a target, and returns the started query. Unbounded state is stored in
tables; Spark's state store holds only the one row per plant needed to track freshness.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, to_json
from pyspark.sql.streaming import StreamingQuery

from windlake.functions.instants import (
    truncate_to_day,
    slot_number,
    slot_start,
    minutes_between,
)
from windlake.functions.names import name_key
from windlake.functions.rules import (
    ValidationRule,
    find_rule_violations,
    complex_rules,
    plant_rules,
)
from windlake.operators.cleaning import (
    drop_invalid_wind,
    normalize_feed_rows,
    fill_missing_measures,
    get_valid_readings,
)
from windlake.operators.frames import cached, filter_not_null
from windlake.operators.name_keys import NameKeys, build_name_key_lookup
from windlake.operators.scoping import build_project_lookup
from windlake.schema import (
    CODE,
    COMPLEX_NAME,
    CORE_CODE,
    READING_DATE,
    INSTANT,
    YEAR_MONTH,
    PROJECT,
    RESTRICTION_REASON,
    VERIFIED,
)
from windlake.streaming.runtime import StreamTarget, with_batch_cache
from windlake.streaming.sessions import upsert_sessions
from windlake.streaming.totals import upsert_totals


def start_rule_alerts(
    plants: DataFrame, complexes: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Maintain one alert per violated physical rule, plant or complex, and day."""
    row_log = target.log("offences")
    table = target.table(YEAR_MONTH)
    event_time = col(INSTANT)
    measures = {"n_violations": lit(1), "first_at": event_time, "last_at": event_time}
    aggregations = {"n_violations": F.sum, "first_at": F.min, "last_at": F.max}

    def upsert_batch(violations_df: DataFrame, batch_id: int) -> None:
        new_df = row_log.new_rows(violations_df, batch_id).withColumns(
            {READING_DATE: truncate_to_day(INSTANT), **measures}
        )
        upsert_totals(table, new_df, batch_id, ["rule_name", "subject"], aggregations)

    plant_violations_df = _find_rule_violations(plants, plant_rules(), col(CODE))
    complex_violations_df = _find_rule_violations(
        complexes, complex_rules(), name_key(COMPLEX_NAME)
    )
    return target.start(
        plant_violations_df.union(complex_violations_df), with_batch_cache(upsert_batch)
    )


def start_curtailment_sessions(
    complexes: DataFrame, target: StreamTarget, max_break_slots: int = 1
) -> StreamingQuery:
    """Sessionize each complex's curtailed slots, allowing gaps of up to `max_break_slots`.

    Newly curtailed slots in each batch are merged into adjacent or overlapping sessions, so a
    late-arriving row can merge two sessions into one.
    """
    row_log = target.log("slots")
    table = target.table(YEAR_MONTH)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(build_name_key_lookup(batch_df)) as name_lookup_df:
            new_df = row_log.new_rows(
                NameKeys(name_lookup_df).attach(batch_df).drop(COMPLEX_NAME), batch_id
            )
        upsert_sessions(table, new_df, batch_id, max_break_slots)

    curtailed_df = filter_not_null(complexes, COMPLEX_NAME, INSTANT, RESTRICTION_REASON)
    slots_df = curtailed_df.select(
        COMPLEX_NAME, slot_start(slot_number(INSTANT)).alias(INSTANT)
    )
    return target.start(slots_df, with_batch_cache(upsert_batch))


def start_plant_freshness(
    plants: DataFrame,
    registry: DataFrame,
    target: StreamTarget,
    stale_after_minutes: int = 1440,
) -> StreamingQuery:
    """Track each registered plant's latest valid reading and its lag behind the freshest plant."""
    project_lookup_df = build_project_lookup(registry)
    reading = struct(col(INSTANT).alias("latest"), col(VERIFIED).alias("verified_mw"))
    latest_readings_df = (
        get_valid_readings(plants)
        .join(project_lookup_df, CORE_CODE)
        .groupBy(CORE_CODE)
        .agg(F.max(reading).alias("reading"))
        .select(CORE_CODE, "reading.*")
    )

    def overwrite_freshness(batch_df: DataFrame, _batch_id: int) -> None:
        lag_minutes = minutes_between("latest", batch_df.agg(F.max("latest")).scalar())
        is_stale = coalesce(col("lag_minutes") > stale_after_minutes, lit(True))
        target.table().replace(
            batch_df.join(project_lookup_df, CORE_CODE, "right")
            .select(
                CORE_CODE,
                PROJECT,
                "latest",
                "verified_mw",
                lag_minutes.alias("lag_minutes"),
            )
            .withColumn("stale", is_stale)
        )

    return target.start(
        latest_readings_df, with_batch_cache(overwrite_freshness), "complete"
    )


def _find_rule_violations(
    raw_df: DataFrame, rules: list[ValidationRule], subject: Column
) -> DataFrame:
    """Return one row per rule violated by each valid row with a non-null timestamp.

    Rules are evaluated after filling missing measures; `row` keeps the unfilled values for
    deduplication.
    """
    normalized_df = normalize_feed_rows(
        drop_invalid_wind(filter_not_null(raw_df, INSTANT))
    )
    violations_df = find_rule_violations(
        fill_missing_measures(normalized_df.withColumn("row", struct("*"))), rules
    )
    row_json = to_json(col("row").dropFields(INSTANT)).alias("row")
    return violations_df.select(
        "rule_name", subject.alias("subject"), INSTANT, row_json
    )
