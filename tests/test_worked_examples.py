"""Check reports and profiles of a small synthetic grid against hand-calculated rows."""

from datetime import date
from numbers import Real

import pytest

from tests.messy_inputs import write_inputs
from tests.support import (
    parse_timestamp,
    code,
    core,
    reading,
    restriction,
    collect_rows,
)
from windlake.catalogue import get_all_queries
from windlake.schema import (
    COMPLEX_FEED,
    ESTIMATED,
    INSTANT,
    LIMITED_GENERATION,
    RESTRICTION_REASON,
)

# Both days are Sundays.
FIRST = parse_timestamp("2026-02-01 00:00")
SECOND = parse_timestamp("2026-02-01 00:30")
MARCH = parse_timestamp("2026-03-01 05:00")
DAY = date(2026, 2, 1)
FEB = "2026-02"
MAR = "2026-03"
SERRA = "Conj. Serra"

TABLES = {
    "plant_registry": [
        (core(1), "A", None),
        (core(2), "B", None),
        (core(3), "C", None),
    ],
    "plant_readings": [
        reading(1, FIRST, estimated=10.0, verified=6.0),
        reading(1, FIRST, estimated=10.0, verified=6.0, month=MAR),
        reading(1, SECOND, estimated=10.0, verified=12.0, wind=41.0),
        reading(1, MARCH, name="Vale", estimated=4.0, verified=2.0, month=MAR),
        reading(2, FIRST, subsystem="N", estimated=None, verified=-2.0),
        reading(2, "2026-02-01 01:00", flag=1.0, estimated=6.0, verified=8.0),
        reading(9, FIRST, estimated=20.0, verified=22.0),
        reading("-", None),
    ],
    "complex_readings": [
        restriction(FIRST, limited=24.0, reference=20.0),
        restriction(SECOND, limited=None, reference=8.0, reason=None),
        restriction("2026-02-01 01:00", limited=6.0, reference=12.0, reason="CNF"),
        restriction(
            FIRST, name="Açu", state="PIAUI", limited=40.0, reference=50.0, reason="ene"
        ),
    ],
    "feed_files": [
        (
            "u.csv",
            "usinas",
            DAY,
            FIRST,
            ";".join([*COMPLEX_FEED.columns[:0:-1], "note"]),
        ),
        ("u.csv.tmp", "usinas", DAY, FIRST, "other"),
    ],
    "feed_lines": [(1, "u.csv", "x"), (2, "u.csv", ""), (3, "u.csv", "y")],
}

EXPECTED = {
    "rule_violations": [
        ("negative_generation", code(2), FIRST, -2, 0),
        ("wind_out_of_range", code(1), SECOND, 41, 40),
        ("limit_over_reference", SERRA, FIRST, 24, 20),
    ],
    "null_profile": [
        ("detalhamento", INSTANT, 1, 12.5),
        ("detalhamento", ESTIMATED, 1, 12.5),
        ("usinas", LIMITED_GENERATION, 1, 25),
        ("usinas", RESTRICTION_REASON, 1, 25),
    ],
    "month_coverage": [
        (feed, month, counts.get(month, 0), month not in counts)
        for feed, counts in [("detalhamento", {FEB: 6, MAR: 2}), ("usinas", {FEB: 4})]
        for month in ["2025-10", "2025-11", "2025-12", "2026-01", FEB, MAR]
    ],
    "curtailment_by_state": [
        ("BAHIA", FEB, 20, 12, 3, 0, 0, 200 / 3),
        ("PIAUI", FEB, 25, 0, 0, 0, 20, 100),
    ],
    "curtailment_time_profile": [
        ("BAHIA", 7, 0, 2, 1, 50, 12),
        ("BAHIA", 7, 1, 1, 1, 100, 3),
        ("PIAUI", 7, 0, 1, 1, 100, 20),
    ],
    "top_curtailed_complexes": [(FEB, 1, "ACU", 0.5, 20), (FEB, 2, "CONJSERRA", 1, 15)],
    "plant_curtailment_loss": [
        (core(1), FEB, "A", 1, 2, 10, 20),
        (core(1), MAR, "A", 0, 0, 2, 0),
    ],
    "unseen_restrictions": [
        ("CONJ SERRA", parse_timestamp("2026-02-01 01:00"), "CNF", 3)
    ],
    "portfolio_market_share": [
        ("NE", FEB, 2, 1, 20, 9, 45),
        ("NE", MAR, 1, 1, 1, 1, 100),
        ("N", FEB, 1, 1, -1, -1, 100),
    ],
    "daily_energy_exceedance": [("A", 2, 5, 5, 3, 1.8), ("B", 1, -1, -1, -1, -1)],
    "estimate_accuracy": [("A", FEB, 1, -2, 2, 2, 1.2), ("A", MAR, 1, 2, 2, 2, 0.5)],
    "generation_rollup": [
        ("plant", FEB, "A", SERRA, code(1), 2, 9, 10),
        ("complex", FEB, "A", SERRA, None, 2, 9, 10),
        ("project", FEB, "A", None, None, 2, 9, 10),
        ("plant", FEB, "B", SERRA, code(2), 1, -1, 0),
        ("complex", FEB, "B", SERRA, None, 1, -1, 0),
        ("project", FEB, "B", None, None, 1, -1, 0),
        ("portfolio", FEB, None, None, None, 3, 8, 10),
        ("plant", MAR, "A", SERRA, code(1), 1, 1, 2),
        ("complex", MAR, "A", SERRA, None, 1, 1, 2),
        ("project", MAR, "A", None, None, 1, 1, 2),
        ("portfolio", MAR, None, None, None, 1, 1, 2),
    ],
    "restrictions_by_project": [("A", FEB, "ENE", 0.5, 12), ("B", FEB, "ENE", 0.5, 12)],
    "file_schema_drift": [
        ("u.csv", "nom_usina", "missing", 2),
        ("u.csv", "note", "extra", 2),
    ],
    "dimension_conflicts": [
        ("plant_complexes", code(1), 2),
        ("complex_subsystems", SERRA, 2),
    ],
    "complex_name_crosswalk": [
        ("detalhamento", SERRA, "CONJSERRA", 7, True),
        ("detalhamento", "Vale", "VALE", 1, False),
        ("usinas", "CONJ SERRA", "CONJSERRA", 3, True),
        ("usinas", "Açu", "ACU", 1, False),
    ],
    "registry_reconciliation": [
        (core(1), "A", "reporting", 4, 1, MARCH),
        (core(2), "B", "reporting", 2, 1, parse_timestamp("2026-02-01 01:00")),
        (core(3), "C", "silent", 0, 0, None),
        (core(9), None, "unregistered", 1, 1, FIRST),
        (None, None, "no_core", 1, 1, None),
    ],
    "feed_reconciliation": [("CONJSERRA", DAY, 3, 23, 20, 1.15)],
    "project_freshness": [
        ("A", FIRST, MARCH, "01/03/2026 05:00", True),
        ("B", FIRST, FIRST, "01/02/2026 00:00", False),
        ("C", None, None, None, False),
    ],
    "invalid_wind_impact": [
        (core(1), FEB, "A", 2, 0, 0, 0, 9),
        (core(1), MAR, "A", 1, 0, 0, 0, 1),
        (core(2), FEB, "B", 2, 1, 50, 4, -1),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("grid"), TABLES)


def sort_rows(rows):
    return sorted(
        rows, key=lambda row: [f"{v:f}" if isinstance(v, Real) else str(v) for v in row]
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, folder, name):
    expected = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in sort_rows(EXPECTED[name])
    ]
    assert sort_rows(collect_rows(get_all_queries()[name](spark, folder))) == expected


def test_daily_completeness_lists_every_registered_plant_on_every_day(spark, folder):
    rows = collect_rows(get_all_queries()["plant_daily_completeness"](spark, folder))
    assert len(rows) == len({row[:2] for row in rows}) == 3 * 182
    assert sort_rows(row for row in rows if row[3:] != (0, 0, True)) == [
        (core(1), DAY, "A", 2, 200 / 48, True),
        (core(1), MARCH.date(), "A", 1, 100 / 48, True),
        (core(2), DAY, "B", 1, 100 / 48, True),
    ]
