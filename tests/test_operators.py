"""Test the generic operators against brute-force implementations on random, skewed data."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import groupby, pairwise
from string import ascii_uppercase

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, substring

from tests.support import assert_rows_equal, collect_rows
from windlake.operators.components import with_component
from windlake.operators.medians import summarize_with_median
from windlake.operators.numbering import add_row_numbers
from windlake.operators.period_sums import PeriodSums
from windlake.operators.similarity import generate_candidate_pairs, fuzzy_join
from windlake.operators.timeline import (
    BLOCK_SLOTS,
    find_change_points,
    find_consecutive_runs,
    with_lookback_columns,
    with_rolling_sums,
)
from windlake.sources.scratch import create_literal_df


@pytest.fixture(scope="module")
def series():
    """Values by key and slot for three series: with gaps, contiguous across blocks, and sparse."""
    rng = random.Random(2)
    slots_by_key = {
        "patchy": [slot for slot in range(3 * BLOCK_SLOTS) if rng.random() < 0.8],
        "unbroken": range(BLOCK_SLOTS - 2, 3 * BLOCK_SLOTS + 2),
        "sparse": [
            0,
            BLOCK_SLOTS - 1,
            BLOCK_SLOTS,
            2 * BLOCK_SLOTS - 1,
            7 * BLOCK_SLOTS,
        ],
    }
    return {
        key: {slot: rng.randrange(3) for slot in slots}
        for key, slots in slots_by_key.items()
    }


@pytest.fixture
def series_rows(spark, series):
    rows = [
        (key, slot, value)
        for key, values in series.items()
        for slot, value in values.items()
    ]
    return create_literal_df(spark, rows, "key string, slot_no bigint, value int")


def reference_rolling_sums(series, n_slots):
    return [
        (key, slot, value, sum(values.get(slot - lag, 0) for lag in range(n_slots)))
        for key, values in series.items()
        for slot, value in values.items()
    ]


def test_lookback_window_spans_block_boundaries(series, series_rows):
    def build_columns(window):
        return {"recent": F.sum("value").over(window.rangeBetween(-4, 0))}

    assert_rows_equal(
        with_lookback_columns(series_rows, ["key"], 4, build_columns),
        reference_rolling_sums(series, 5),
    )


@pytest.mark.parametrize("n_slots", [1, 48])
def test_rolling_sums_use_time_based_window(series, series_rows, n_slots):
    sums_df = with_rolling_sums(series_rows, ["key"], n_slots, {"recent": col("value")})
    assert_rows_equal(sums_df, reference_rolling_sums(series, n_slots))


@pytest.mark.parametrize("min_slots", [1, 2, 6])
def test_consecutive_runs_are_merged_across_blocks(series, series_rows, min_slots):
    expected = []
    for key, values in series.items():
        for _, run in groupby(enumerate(values), key=lambda item: item[1] - item[0]):
            slots = [slot for _, slot in run]
            if len(slots) >= min_slots:
                expected.append(
                    (key, slots[0], len(slots), sum(values[slot] for slot in slots))
                )
    assert_rows_equal(
        find_consecutive_runs(series_rows, ["key"], ["value"], min_slots), expected
    )


def test_change_points_compare_with_previous_row_across_gaps(series, series_rows):
    expected = [
        (key, slot, value, prev_value)
        for key, values in series.items()
        for (_, prev_value), (slot, value) in pairwise([(None, None), *values.items()])
        if prev_value != value
    ]
    changes_df = find_change_points(
        series_rows, ["key"], "slot_no", "value", lambda prev: prev != col("value")
    )
    assert_rows_equal(changes_df, expected)


def test_row_numbers_follow_sort_order_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    names = [f"name {number}" for number in random.Random(3).sample(range(10**6), 500)]
    df = create_literal_df(session, [[name] for name in [*names, None]], "name string")
    assert_rows_equal(
        add_row_numbers(df, ["name"], "id", start=10),
        enumerate([None, *sorted(names)], 10),
    )
    assert add_row_numbers(df.filter("false"), ["name"], "id").isEmpty()


def test_medians_are_exact(spark):
    rng = random.Random(4)
    groups = {
        f"size {size}": [rng.random() for _ in range(size)] for size in range(1, 9)
    }
    groups["even"] = [rng.gauss(0, 1) for _ in range(120_000)]
    groups["odd"] = [rng.expovariate(1) for _ in range(30_001)]
    groups["two values"] = [1.0, 5.0] * 15_000
    rows = [(key, value) for key, values in groups.items() for value in values]
    rows = create_literal_df(spark, rows, "key string, value double")
    assert_rows_equal(
        summarize_with_median(rows, ["key"], "value", F.max("value")),
        [(key, len(v), max(v), statistics.median(v)) for key, v in groups.items()],
    )


def test_connected_components_handle_long_chains_and_large_hubs(spark):
    members = random.Random(5).sample(range(10**4), 400)
    chain = members[:120]
    hub = members[120:390]
    singletons = members[390:]
    memberships = [(member, str(pair)) for pair in pairwise(chain) for member in pair]
    memberships += [(member, "hub") for member in hub] + [
        (member, None) for member in singletons
    ]
    labelled_df = with_component(
        create_literal_df(spark, memberships, "member int, link string"),
        "member",
        "link",
    )
    components = [chain, hub, *([member] for member in singletons)]
    assert_rows_equal(
        labelled_df.select("member", "component").distinct(),
        [(member, min(component)) for component in components for member in component],
    )


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def test_fuzzy_join_finds_all_pairs_within_edit_distance(spark):
    rng = random.Random(6)

    def add_typos(name):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(name) + 1)
            name = (
                name[:pos] + rng.choice(["", "A", "X"]) + name[pos + rng.randrange(2) :]
            )
        return name

    targets = {
        "".join(rng.choices("ABC", k=length)) for length in [*range(1, 40), 60, 90]
    }
    probes = {add_typos(target) for target in sorted(targets) for _ in range(25)}
    pairs = [(p, t) for p in probes for t in targets if abs(len(p) - len(t)) <= 2]
    matches_df = fuzzy_join(
        create_literal_df(spark, [[name] for name in probes], "probe string"),
        "probe",
        create_literal_df(spark, [[name] for name in targets], "target string"),
        "target",
    )
    assert_rows_equal(
        matches_df,
        [(*pair, distance) for pair in pairs if (distance := levenshtein(*pair)) <= 2],
    )


@pytest.mark.parametrize(
    ("prefix", "n_probes", "n_targets"), [(25, 200, 2000), (600, 40, 200)]
)
def test_candidate_pairs_avoid_cross_join_on_long_common_prefix(
    spark, prefix, n_probes, n_targets
):
    rng = random.Random(8)

    def random_string(length):
        return "".join(rng.choices(ascii_uppercase, k=length))

    common_prefix = random_string(prefix)
    targets = {random_string(5) for _ in range(n_targets)}
    probes = {random_string(rng.randint(4, 6)) for _ in range(n_probes)} | {
        min(targets)[1:] + "Q"
    }
    dfs = [
        create_literal_df(
            spark, [[common_prefix + name] for name in names], f"{column} string"
        )
        for column, names in (("probe", probes), ("target", targets))
    ]
    suffix_cols = (
        substring(column, len(common_prefix) + 1, 9) for column in ("probe", "target")
    )
    candidates = collect_rows(generate_candidate_pairs(*dfs), *suffix_cols)
    assert len(candidates) < 0.05 * len(probes) * len(targets)
    likely_pairs = (
        (p, t) for p in probes for t in targets if sum(letter in t for letter in p) >= 3
    )
    assert {pair for pair in likely_pairs if levenshtein(*pair) <= 2} <= set(candidates)


def test_period_sums_cover_each_period_exactly_once(spark):
    rng = random.Random(7)

    def random_time_key():
        timestamp = datetime(2024, 11, 1) + timedelta(minutes=rng.randrange(500 * 1440))
        return int(timestamp.strftime("%Y%m%d%H%M"))

    def random_bound():
        return rng.choice(
            [None, random_time_key(), rng.choice(facts)[1], 100001010000, 999912312359]
        )

    facts = [
        (rng.choice("AAB"), random_time_key(), rng.randrange(1, 99))
        for _ in range(4000)
    ]
    periods = [(random_bound(), random_bound()) for _ in range(150)]
    periods += [(key, key + offset) for _, key, _ in facts[:20] for offset in (0, 100)]
    requests = [
        (n, rng.choice("AABC"), *period, n % 2 == 0) for n, period in enumerate(periods)
    ]

    expected = defaultdict(Counter)
    for request_id, subject, first_key, last_key, by_day in requests:
        for fact_subject, key, value in facts:
            if fact_subject == subject and (first_key or key) <= key <= (
                last_key or key
            ):
                expected[request_id][key // (10**4 if by_day else 10**6)] += value

    sums = PeriodSums(
        create_literal_df(spark, facts, "subject string, fk_tempo long, mw int"), ["mw"]
    )
    schema = "id int, subject string, first_key long, last_key long, by_day boolean"
    partial_sums_df = sums.covering(
        create_literal_df(spark, requests, schema), col("by_day")
    )
    totals_df = partial_sums_df.groupBy(
        "id", expr("fk_tempo div if(by_day, 10000, 1000000)")
    ).sum("mw")
    assert_rows_equal(
        totals_df,
        [(n, *item) for n, totals in expected.items() for item in totals.items()],
    )
