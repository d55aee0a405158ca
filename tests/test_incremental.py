from pathlib import Path

import pytest

from tests.support import (
    assert_rows_equal,
    parse_timestamp,
    code,
    core,
    plant_feed,
    reading,
    make_registry,
)
from windlake.plans.history import build_membership_history
from windlake.plans.merges import upsert_plant_dimension, upsert_readings
from windlake.schema import INSTANT, VERIFIED
from windlake.sources.lake import CURRENT_READINGS, Lake


def get_parquet_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


def test_upsert_readings_is_idempotent_and_order_independent(spark, tmp_path):
    old_df = plant_feed(
        spark,
        reading(1, "2026-01-01", verified=1.0, month="2026-01"),
        reading(1, "2026-01-01", verified=None, month="2026-01"),
        reading(1, "2026-02-01", verified=7.0),
    )
    new_df = plant_feed(
        spark,
        reading(
            f"EOL.{core(1)}.02", "2026-02-01", verified=float("nan"), month="2026-03"
        ),
        reading(1, None),
        reading("-"),
    )
    expected = [
        (parse_timestamp("2026-01-01"), 1.0),
        (parse_timestamp("2026-02-01"), None),
    ]

    forward_lake = Lake(spark, f"{tmp_path}/forward")
    backward_lake = Lake(spark, f"{tmp_path}/backward")
    upsert_readings(forward_lake, old_df)
    january_mtimes = get_parquet_mtimes(
        f"{forward_lake.table(CURRENT_READINGS).path}/reading_date=2026-01-01"
    )
    upsert_readings(forward_lake, new_df)
    assert_rows_equal(
        upsert_readings(forward_lake, new_df).select(INSTANT, VERIFIED), expected
    )
    assert (
        january_mtimes
        and january_mtimes.items() <= get_parquet_mtimes(forward_lake.root).items()
    )

    upsert_readings(backward_lake, new_df)
    assert_rows_equal(
        upsert_readings(backward_lake, old_df).select(INSTANT, VERIFIED), expected
    )


def test_upsert_plant_dimension_preserves_surrogate_keys(spark, lake):
    registry = make_registry(spark, {1: "A", 2: "A", 3: "B", 4: "B"})
    february = parse_timestamp("2026-02-01")
    march = parse_timestamp("2026-03-01")
    upsert_plant_dimension(
        lake, plant_feed(spark, reading(2), reading(3), reading(9)), registry
    )
    new_df = plant_feed(
        spark, reading(1, None), reading(3, march), reading(4, flag=1.0)
    )
    assert_rows_equal(
        upsert_plant_dimension(lake, new_df, registry),
        [
            (code(2), "A", 1, 1, february, february, "retained"),
            (code(3), "B", 2, 2, february, march, "matched"),
            (code(1), "A", None, 3, None, None, "inserted"),
        ],
    )
    rerun_df = upsert_plant_dimension(lake, new_df, registry).select("ceg", "id_spe")
    assert_rows_equal(rerun_df, [(code(2), 1), (code(3), 2), (code(1), 3)])


def test_membership_history_adds_version_on_rejoin_but_not_on_spelling_change(spark):
    observations = [
        ("2025-01-01", "Açu"),
        ("2025-06-01", "A-C-U"),
        ("2025-07-01", "Serra"),
        ("2025-07-01", "Vale"),
        ("2025-08-01", "-.-"),
        ("2025-12-01", "ACU"),
    ]
    plants_df = plant_feed(
        spark, reading(2), *(reading(1, day, name=name) for day, name in observations)
    )
    assert_rows_equal(
        build_membership_history(plants_df),
        [
            (
                core(1),
                1,
                "ACU",
                parse_timestamp("2025-01-01"),
                parse_timestamp("2025-07-01"),
            ),
            (
                core(1),
                2,
                "SERRA",
                parse_timestamp("2025-07-01"),
                parse_timestamp("2025-12-01"),
            ),
            (core(1), 3, "ACU", parse_timestamp("2025-12-01"), None),
            (core(2), 1, "CONJSERRA", parse_timestamp("2026-02-01"), None),
        ],
    )
