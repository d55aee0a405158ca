from tests.support import (
    assert_rows_equal,
    parse_timestamp,
    code,
    complex_feed,
    plant_feed,
    reading,
    make_registry,
    restriction,
    collect_rows,
)
from windlake.operators.cleaning import clean
from windlake.operators.joining import (
    build_analytic_rows,
    prepare_join_inputs,
    replicate_per_match,
    find_duplicate_join_keys,
)
from windlake.operators.modeling import build_model
from windlake.operators.scoping import (
    filter_portfolio_complexes,
    filter_portfolio_plants,
)
from windlake.plans.steps import CleaningReport, write_clean_feed
from windlake.quality.matching import audit_join_cardinality
from windlake.schema import (
    CODE,
    COMPLEX_NAME,
    FLAG,
    INSTANT,
    LIMITED_GENERATION,
    YEAR_MONTH,
    PROJECT,
    STATE,
    SUBSYSTEM,
    VERIFIED,
)
from windlake.sources.lake import CLEAN_PLANTS

NAN = float("nan")


def test_cleaning_deduplicates_before_filling_nulls(spark, lake):
    raw_df = plant_feed(
        spark,
        reading(verified=None),
        reading(verified=NAN, month="2026-03"),
        reading(verified=0.0),
        reading(instant=None),
        reading(flag=1.0),
        reading(flag=1.0),
        reading(flag=None),
        reading(flag=NAN),
    )
    table = lake.table(CLEAN_PLANTS)
    report = write_clean_feed(raw_df, table)
    assert report == CleaningReport(
        8, 3, 2, 3, {INSTANT: 12.5, FLAG: 25.0, VERIFIED: 25.0}
    )
    expected_rows = [
        reading(verified=0.0),
        reading(verified=0.0),
        reading(instant=None),
    ]
    assert_rows_equal(table.read(), [row[:-1] for row in expected_rows])
    assert_rows_equal(clean(raw_df), [row[:-1] for row in expected_rows])


def test_portfolio_filter_matches_only_first_core_in_code(spark):
    plants_df = plant_feed(
        spark, *map(reading, [1, 2, f"{code(2)} / {code(1)}", "-", None])
    )
    filtered_df = filter_portfolio_plants(
        plants_df, make_registry(spark, {1: "007", 3: "ZEF"})
    )
    assert collect_rows(filtered_df, CODE, PROJECT) == [(code(1), "007")]


def test_filters_complexes_by_name_key(spark):
    portfolio_df = plant_feed(
        spark, *(reading(name=name) for name in ("Açu", "AÇU", "-.-", None))
    )
    names = ("A-C-U", "A-C-U", "?", None, "Other")
    complexes_df = complex_feed(spark, *(restriction(name=name) for name in names))
    filtered_df = filter_portfolio_complexes(complexes_df, portfolio_df).select(
        COMPLEX_NAME
    )
    assert_rows_equal(filtered_df, [(name,) for name in names[:-1]])


def test_join_keeps_unmatched_rows_fans_out_and_is_null_safe(spark):
    plants_df = plant_feed(
        spark,
        reading(1),
        reading(2, "2026-02-01 00:00:01"),
        reading(3, None, name=None),
    )
    complexes_df = complex_feed(
        spark,
        restriction(limited=None),
        restriction(limited=2.0),
        restriction(limited=2.0, month="2026-03"),
        restriction(None, name=None, limited=3.0),
    )
    registry_df = make_registry(spark, {1: "A", 2: "A", 3: "A"})
    assert_rows_equal(
        build_analytic_rows(plants_df, complexes_df, registry_df).select(
            CODE, LIMITED_GENERATION, YEAR_MONTH
        ),
        [
            (code(1), 0.0, "2026-02"),
            (code(1), 2.0, "2026-02"),
            (code(2), None, "2026-02"),
            (code(3), 3.0, None),
        ],
    )
    assert collect_rows(
        audit_join_cardinality(plants_df, complexes_df, registry_df)
    ) == [(3, 4, True, 1, 25.0)]


def test_replicating_by_duplicate_keys_matches_join_fanout(spark):
    name_by_plant = {1: "Revised", 2: "Single", 3: "Unmatched", 4: None}
    plants_df = plant_feed(
        spark, *(reading(plant, name=name) for plant, name in name_by_plant.items())
    )
    complexes_df = complex_feed(
        spark,
        restriction(name="REVISED", limited=None),
        restriction(name="REVISED", limited=0.0),
        restriction(name="Re-vised", limited=0.0),
        restriction(name="SINGLE"),
        restriction(name="SINGLE", month="2026-03"),
        restriction(name=None, limited=1.0),
        restriction(name=None, limited=2.0),
    )
    registry_df = make_registry(spark, dict.fromkeys(name_by_plant, "A"))
    portfolio_df, portfolio_complexes_df = prepare_join_inputs(
        plants_df, complexes_df, registry_df
    )
    expected = [(code(plant),) for plant in (1, 1, 1, 2, 3, 4, 4)]
    assert_rows_equal(
        find_duplicate_join_keys(portfolio_complexes_df).drop(INSTANT),
        [("REVISED", 3), (None, 2)],
    )
    assert_rows_equal(
        replicate_per_match(
            portfolio_df, find_duplicate_join_keys(portfolio_complexes_df)
        ).select(CODE),
        expected,
    )
    assert_rows_equal(
        build_analytic_rows(plants_df, complexes_df, registry_df).select(CODE), expected
    )


def test_join_handles_column_name_collisions(spark):
    plants_df = plant_feed(spark, reading())
    plants_df = plants_df.selectExpr(
        "*", f"'Plant 1' AS {COMPLEX_NAME}", f"'CEARA' AS {STATE}"
    )
    joined_df = build_analytic_rows(
        plants_df, complex_feed(spark, restriction()), make_registry(spark, {1: "A"})
    )
    assert collect_rows(joined_df, COMPLEX_NAME, STATE, LIMITED_GENERATION) == [
        ("Plant 1", "BAHIA", 4.0)
    ]


def test_dimensions_use_most_frequent_value_and_break_ties_by_minimum(spark):
    plants_df = plant_feed(
        spark,
        reading(1, "2026-02-01 00:00", name="B", subsystem="S"),
        reading(1, "2026-02-01 00:00:30", name="B", subsystem="NE"),
        reading(1, "2026-02-01 01:00", name="A", subsystem=None),
        *(reading(1, f"2026-02-01 0{hour}:00", name=None) for hour in (2, 3, 4)),
        reading(2, name=None),
        reading(3, None, name="Undated"),
    )
    registry_df = make_registry(spark, {1: "Z", 2: "A", 3: "A"})
    analytic_df = build_analytic_rows(
        plants_df, complex_feed(spark, restriction(name="b")), registry_df
    )
    model = build_model(analytic_df)
    assert_rows_equal(
        model.warehouse.complexes,
        [(1, None, None, "NE"), (2, "A", None, None), (3, "B", "BAHIA", "NE")],
    )
    assert_rows_equal(
        model.warehouse.plants, [(1, code(2), "A", 1), (2, code(1), "Z", 3)]
    )
    assert_rows_equal(
        model.conflicts,
        [("plant_complexes", code(1), 2), ("complex_subsystems", "B", 2)],
    )
    first_minute_df = model.warehouse.times.filter("hora = 0")
    assert_rows_equal(
        first_minute_df,
        [(202602010000, parse_timestamp("2026-02-01"), 2026, 2, 1, 0, 0)],
    )
    assert model.warehouse.generation.count() == 7

    minimal_warehouse = build_model(analytic_df.drop(STATE, SUBSYSTEM)).warehouse
    assert_rows_equal(
        minimal_warehouse.complexes.select(STATE, SUBSYSTEM), [(None, None)] * 3
    )
