"""Tests for the analyses and data quality checks, using small hand-computed cases."""

from datetime import date

from tests.support import (
    assert_rows_equal,
    parse_timestamp,
    code,
    complex_feed,
    core,
    plant_feed,
    reading,
    make_registry,
    restriction,
)
from windlake.analytics.curtailment import find_restriction_episodes
from windlake.analytics.losses import allocate_losses, match_restrictions_asof
from windlake.analytics.networks import group_projects_by_shared_complex
from windlake.analytics.output import interpolate_output_gaps, compute_ramp_stats
from windlake.operators.cleaning import get_valid_readings
from windlake.quality.deliveries import late_arrivals, find_revised_restrictions
from windlake.quality.matching import suggest_name_matches, count_name_spellings
from windlake.quality.overcount import compute_energy_overcount
from windlake.quality.readings import find_reading_gaps, find_stuck_sensor_runs
from windlake.schema import COMPLEX_FEED, PLANT_FEED


def timestamp_at(time):
    return parse_timestamp(f"2026-02-01 {time}")


def test_interpolates_short_gaps_and_reports_all_gaps(spark):
    outputs = [
        ("00:00", 0.0),
        ("00:00", 0.0),
        ("00:10", 4.0),
        ("02:30", 7.0),
        ("05:30", 1.0),
    ]
    rows = [
        reading(1, timestamp_at(time), verified=mw)
        for time, mw in [*outputs, ("06:00", 0.5)]
    ]
    plants_df = plant_feed(spark, *rows, reading(1, timestamp_at("04:00"), flag=1.0))
    observed = {"00:00": 2.0, "02:30": 7.0, "05:30": 1.0, "06:00": 0.5}
    interpolated = {"00:30": 3.0, "01:00": 4.0, "01:30": 5.0, "02:00": 6.0}
    assert_rows_equal(
        interpolate_output_gaps(plants_df),
        [
            (core(1), timestamp_at(time), mw, time in interpolated)
            for time, mw in (observed | interpolated).items()
        ],
    )
    assert_rows_equal(
        find_reading_gaps(plants_df, make_registry(spark, {1: "A"})),
        [
            (core(1), timestamp_at("00:30"), timestamp_at("02:30"), 4, "A"),
            (core(1), timestamp_at("03:00"), timestamp_at("05:30"), 5, "A"),
        ],
    )
    assert_rows_equal(
        compute_ramp_stats(plants_df), [(core(1), "2026-02", 1, -0.5, -0.5, 0.5)]
    )


def test_stuck_sensor_requires_six_consecutive_equal_slots(spark):
    times = ["00:00", "00:30", "01:00", "01:30", "02:00", "02:30"]
    plants_df = plant_feed(
        spark,
        *(reading(1, timestamp_at(time), wind=0.0) for time in times),
        *(reading(2, timestamp_at(time)) for time in [*times[:5], "03:00"]),
    )
    runs_df = find_stuck_sensor_runs(get_valid_readings(plants_df))
    assert_rows_equal(
        runs_df, [(core(1), timestamp_at("00:00"), timestamp_at("03:00"), 6, 0)]
    )


def test_episode_spans_midnight_and_ends_when_reason_changes(spark):
    complexes_df = complex_feed(
        spark,
        restriction("2026-01-31 23:30", limited=2.0),
        restriction("2026-01-31 23:45", limited=6.0),
        restriction(timestamp_at("00:00"), name="Conj. Serra", limited=None),
        restriction(timestamp_at("00:30"), reason="CNF"),
    )
    assert_rows_equal(
        find_restriction_episodes(complexes_df),
        [
            (
                "CONJSERRA",
                "ENE",
                parse_timestamp("2026-01-31 23:30"),
                timestamp_at("00:30"),
                1.0,
                3.0,
            ),
            (
                "CONJSERRA",
                "CNF",
                timestamp_at("00:30"),
                timestamp_at("01:00"),
                0.5,
                2.0,
            ),
        ],
    )


def test_allocates_losses_by_estimate_with_equal_split_fallback(spark):
    plants_df = plant_feed(
        spark,
        *(
            reading(plant, estimated=mw)
            for plant, mw in [(1, 30.0), (2, -5.0), (9, 10.0)]
        ),
        *(reading(plant, timestamp_at("00:30"), estimated=None) for plant in (1, 2)),
    )
    complexes_df = complex_feed(
        spark,
        *(
            restriction(timestamp_at(time), limited=8.0)
            for time in ("00:00", "00:30", "01:00")
        ),
    )
    assert_rows_equal(
        allocate_losses(
            plants_df, complexes_df, make_registry(spark, {1: "A", 2: "B"})
        ),
        [
            (project, "2026-02", "ENE", mwh)
            for project, mwh in [("A", 5), ("B", 2), (None, 1)]
        ],
    )


def test_asof_join_matches_backward_within_one_hour(spark):
    times = ["00:00", "00:10", "01:10", "01:10:01"]
    plants_df = plant_feed(spark, *(reading(1, timestamp_at(time)) for time in times))
    complexes_df = complex_feed(
        spark,
        restriction(timestamp_at("00:10"), limited=None),
        restriction(timestamp_at("00:10"), limited=3.0),
    )
    assert_rows_equal(
        match_restrictions_asof(
            plants_df, complexes_df, make_registry(spark, {1: "A"})
        ),
        [
            (code(1), timestamp_at("00:00"), None, None, None, None),
            (code(1), timestamp_at("01:10"), timestamp_at("00:10"), 3.0, 20.0, "ENE"),
            (code(1), timestamp_at("01:10:01"), None, None, None, None),
        ],
    )


def test_groups_projects_transitively_and_ignores_empty_names(spark):
    plant_complex_pairs = [
        (1, "x"),
        (2, "X"),
        (2, "Y"),
        (3, "Y"),
        (3, "-"),
        (4, "-"),
        (4, None),
    ]
    plants_df = plant_feed(
        spark, *(reading(plant, name=name) for plant, name in plant_complex_pairs)
    )
    assert_rows_equal(
        group_projects_by_shared_complex(
            plants_df, make_registry(spark, {1: "C", 2: "B", 3: "A", 4: "D"})
        ),
        [("A", "A", 3, 2), ("B", "A", 3, 2), ("C", "A", 3, 2), ("D", "D", 1, 0)],
    )


def test_suggests_closest_name_and_breaks_ties_alphabetically(spark):
    plants_df = plant_feed(
        spark, *(reading(name=name) for name in ("Barra", "Serra", "Terra"))
    )
    complexes_df = complex_feed(
        spark, *(restriction(name=name) for name in ("Erra", "Vale", "SERRA"))
    )
    suggestions_df = suggest_name_matches(
        count_name_spellings({PLANT_FEED: plants_df, COMPLEX_FEED: complexes_df})
    )
    assert_rows_equal(
        suggestions_df, [("ERRA", 1, "SERRA", 1), ("VALE", 1, None, None)]
    )


def test_revisions_count_as_new_rows_but_duplicates_do_not(spark):
    complexes_df = complex_feed(
        spark,
        restriction(limited=None),
        restriction(limited=0.0, month="2026-04"),
        *(
            restriction(timestamp_at("00:30"), month=month)
            for month in ("2026-02", "2026-03")
        ),
        restriction(timestamp_at("01:00")),
    )
    file_months = (date(2026, 2, 1), date(2026, 4, 1))
    assert_rows_equal(
        find_revised_restrictions(complexes_df),
        [
            (
                "CONJSERRA",
                timestamp_at("00:00"),
                *file_months,
                None,
                0.0,
                20.0,
                20.0,
                "ENE",
                "ENE",
            )
        ],
    )
    assert_rows_equal(
        late_arrivals(complexes_df).drop("ano_mes"),
        [("2026-02", 3, 3, 75.0), ("2026-03", 1, 0, 75.0), ("2026-04", 1, 1, 100.0)],
    )


def test_overcount_separates_revisions_from_join_fanout(spark):
    plants_df = plant_feed(
        spark, reading(verified=10.0), reading(verified=8.0, month="2026-03")
    )
    complexes_df = complex_feed(
        spark, restriction(limited=1.0), restriction(limited=2.0)
    )
    overcount_df = compute_energy_overcount(
        plants_df, complexes_df, make_registry(spark, {1: "A"})
    )
    assert_rows_equal(overcount_df, [("A", "2026-02", 4.0, 5.0, 9.0, 18.0, 350.0)])


def test_flagged_revision_supersedes_reported_reading(spark):
    revision = reading(verified=2.0, flag=1.0, month="2026-03")
    plants_df = plant_feed(
        spark, reading(verified=10.0), revision, reading(1, timestamp_at("00:30"))
    )
    overcount_df = compute_energy_overcount(
        plants_df, complex_feed(spark), make_registry(spark, {1: "A"})
    )
    assert_rows_equal(overcount_df, [("A", "2026-02", 4.5, 5.0, 0.0, 9.5, 500 / 4.5)])
