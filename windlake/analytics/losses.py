"""Curtailment losses of portfolio plants, including restrictions that the exact join misses."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    last,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from windlake.functions.instants import SLOT_MINUTES, month_label
from windlake.functions.measures import energy_mwh, percent, total_energy_mwh
from windlake.operators.cleaning import clean
from windlake.operators.frames import union_all, filter_not_null
from windlake.operators.joining import (
    JOIN_KEYS,
    RESTRICTED,
    prepare_join_inputs,
    flag_restricted_readings,
    get_restriction_rows,
)
from windlake.operators.name_keys import NameKeys
from windlake.operators.scoping import get_raw_portfolio_rows, with_project
from windlake.operators.timeline import with_lookback_columns, slot_no
from windlake.schema import (
    CODE,
    COMPLEX_NAME,
    CORE_CODE,
    ESTIMATED,
    INSTANT,
    LIMITED_GENERATION,
    LOST_MWH,
    YEAR_MONTH,
    NAME_KEY,
    PROJECT,
    RESTRICTION_REASON,
    REFERENCE_GENERATION,
    SLOT_NO,
    VERIFIED,
)
from windlake.sources.scratch import materialize


def plant_shortfalls(
    plants: DataFrame, complexes: DataFrame, registry: DataFrame
) -> DataFrame:
    """Sum each registered plant's monthly shortfall against its estimate while restricted."""
    readings = flag_restricted_readings(plants, complexes, registry)
    shortfall = greatest(col(ESTIMATED) - col(VERIFIED), lit(0.0))
    return (
        filter_not_null(readings, ESTIMATED, VERIFIED)
        .groupBy(CORE_CODE, month_label(INSTANT).alias(YEAR_MONTH), PROJECT)
        .agg(
            count_if(RESTRICTED).alias("n_restricted"),
            total_energy_mwh(when(col(RESTRICTED), shortfall)).alias("shortfall_mwh"),
            total_energy_mwh(ESTIMATED).alias("estimated_mwh"),
        )
        .withColumn("loss_pct", percent("shortfall_mwh", "estimated_mwh"))
    )


def allocate_losses(
    plants: DataFrame, complexes: DataFrame, registry: DataFrame
) -> DataFrame:
    """Allocate each restriction's lost energy to the complex's plants, and sum it per project.

    Plants are weighted by estimated generation, or equally if no estimate is positive. Other
    owners' shares go to a null project, so the shares add up to the loss. Both sides are
    pre-aggregated per complex and instant to avoid a many-to-many join of individual rows.
    """
    name_keys = NameKeys.of(plants, complexes)
    losses = get_restriction_rows(complexes, name_keys).groupBy(
        *JOIN_KEYS, RESTRICTION_REASON
    )
    losses = materialize(
        losses.agg(total_energy_mwh(LIMITED_GENERATION).alias("loss")), "losses"
    )

    # Losses grow with the feed, so use a sort-merge join instead of a broadcast. Its shuffle is
    # reused for cleaning, which then only processes restricted rows, and for the aggregation.
    restricted_readings = clean(
        name_keys.matchable(plants).join(losses.hint("merge"), JOIN_KEYS, "left_semi")
    )
    weight = F.sum(greatest(ESTIMATED, lit(0.0))).alias("weight")
    project_weights = with_project(restricted_readings, registry).groupBy(
        *JOIN_KEYS, PROJECT
    )
    project_weights = materialize(
        project_weights.agg(weight, count("*").alias("n_plants")), "stakes"
    )

    total_weights = project_weights.groupBy(*JOIN_KEYS).agg(
        F.sum("weight").alias("all_weight"), F.sum("n_plants").alias("all_plants")
    )
    share = coalesce(
        try_divide("weight", "all_weight"), try_divide("n_plants", "all_plants")
    )
    return (
        project_weights.join(total_weights, JOIN_KEYS)
        .join(losses, JOIN_KEYS)
        .groupBy(PROJECT, month_label(INSTANT).alias(YEAR_MONTH), RESTRICTION_REASON)
        .agg(F.sum(col("loss") * share).alias("allocated_mwh"))
    )


def restrictions_without_readings(
    plants: DataFrame, complexes: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return restrictions on portfolio complexes at instants with no clean portfolio reading.

    The warehouse derives its restrictions from readings, so its totals omit exactly these rows.
    """
    name_keys = NameKeys.of(plants, complexes)
    reading_keys = (
        name_keys.attach(get_raw_portfolio_rows(plants, registry))
        .select(*JOIN_KEYS)
        .distinct()
    )
    reading_keys = materialize(reading_keys, "seen-instants")
    return (
        get_restriction_rows(complexes, name_keys)
        .join(reading_keys.select(NAME_KEY).distinct(), NAME_KEY, "left_semi")
        .join(reading_keys, JOIN_KEYS, "left_anti")
        .select(
            COMPLEX_NAME,
            INSTANT,
            RESTRICTION_REASON,
            energy_mwh(LIMITED_GENERATION).alias(LOST_MWH),
        )
    )


def match_restrictions_asof(
    plants: DataFrame,
    complexes: DataFrame,
    registry: DataFrame,
    tolerance_slots: int = 2,
) -> DataFrame:
    """As-of join portfolio readings with no exact match to their complex's latest earlier row.

    The matched row is at most `tolerance_slots` half hours older; without one, its columns are
    null. Ties on the instant are broken by the highest limit, then reference, then reason.
    """
    join_inputs = prepare_join_inputs(plants, complexes, registry)
    readings, complex_states = (filter_not_null(df, *JOIN_KEYS) for df in join_inputs)
    unmatched = readings.join(complex_states, JOIN_KEYS, "left_anti")
    unmatched = materialize(unmatched.select(CODE, *JOIN_KEYS), "unmatched")

    lookup_keys = unmatched.select(*JOIN_KEYS, slot_no()).distinct()
    lookback_slots = explode(sequence(col(SLOT_NO) - tolerance_slots, SLOT_NO)).alias(
        SLOT_NO
    )
    state = struct(
        col(INSTANT).alias("matched_instant"),
        LIMITED_GENERATION,
        REFERENCE_GENERATION,
        RESTRICTION_REASON,
    )
    candidates = (
        complex_states.select("*", slot_no())
        .join(
            lookup_keys.select(NAME_KEY, lookback_slots),
            [NAME_KEY, SLOT_NO],
            "left_semi",
        )
        .groupBy(*JOIN_KEYS, SLOT_NO)
        .agg(F.max(state).alias("state"))
    )

    def forward_fill_state(window: WindowSpec) -> dict[str, Column]:
        return {"latest": last("state", ignorenulls=True).over(window)}

    timeline = union_all([candidates, lookup_keys])
    tolerance = expr(f"INTERVAL {tolerance_slots * SLOT_MINUTES} MINUTES")
    within_tolerance = col("latest.matched_instant") >= col(INSTANT) - tolerance
    matches = (
        with_lookback_columns(
            timeline, [NAME_KEY], tolerance_slots, forward_fill_state, order=[INSTANT]
        )
        .filter(isnull("state") & within_tolerance)
        .select(*JOIN_KEYS, "latest")
    )
    return unmatched.join(matches, JOIN_KEYS, "left").select(CODE, INSTANT, "latest.*")
