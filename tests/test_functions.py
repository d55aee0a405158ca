import random
import re
import sys
import unicodedata
from datetime import date

from pyspark.sql.functions import struct

from tests.support import parse_timestamp, collect_rows
from windlake.functions import instants
from windlake.functions.measures import canonical, parse_number, rounded_percent
from windlake.functions.names import name_key, plant_core
from windlake.functions.rules import find_rule_violations, complex_rules, plant_rules
from windlake.schema import LIMITED_GENERATION, REFERENCE_GENERATION, VERIFIED, WIND
from windlake.sources.scratch import create_literal_df

NAN = float("nan")


def apply_to_values(spark, column_fn, values, data_type="string"):
    df = create_literal_df(spark, [[value] for value in values], f"x {data_type}")
    return [row[0] for row in df.select(column_fn("x")).collect()]


def assert_function_outputs(spark, column_fn, cases, data_type="string"):
    assert (
        dict(
            zip(cases, apply_to_values(spark, column_fn, cases, data_type), strict=True)
        )
        == cases
    )


def test_plant_core_extracts_first_match(spark):
    cases = {
        "EOL.001234-5.01": "001234-5",
        "EOL.000001-1.01 / EOL.000002-2.01": "000001-1",
        "91234567-89": "234567-8",
        "EOL.1234-5.01": None,
        "１２３４５６-７": None,
        "-": None,
        None: None,
    }
    assert_function_outputs(spark, plant_core, cases)


def test_name_key_ignores_case_accents_and_punctuation(spark):
    cases = {
        "São João Ⅱ": "SAOJOAOII",
        unicodedata.normalize("NFD", "Conj. Açude"): "CONJACUDE",
        "Nº\N{NO-BREAK SPACE}1": "N1",
        "Straße ½": "STRASSE12",
        "-.-": "",
        "": "",
        None: None,
    }
    assert_function_outputs(spark, name_key, cases)


def test_name_key_matches_nfkd_normalization_for_all_characters(spark):
    characters = [
        char
        for char in map(chr, range(sys.maxunicode + 1))
        if unicodedata.category(char) not in ("Cn", "Co", "Cs")
    ]
    random.Random(0).shuffle(characters)
    names = [
        "".join(characters[start : start + 200])
        for start in range(0, len(characters), 200)
    ]
    expected_keys = [
        re.sub("[^A-Z0-9]", "", unicodedata.normalize("NFKD", name.upper()))
        for name in names
    ]
    assert apply_to_values(spark, name_key, names) == expected_keys


def test_parses_all_supported_timestamp_formats(spark):
    cases = {
        "2025-10-31 23:30:15": parse_timestamp("2025-10-31 23:30:15"),
        "2025-10-31T23:30": parse_timestamp("2025-10-31 23:30"),
        "2025-11-01": parse_timestamp("2025-11-01"),
        "01/10/2025": parse_timestamp("2025-01-10"),
        "13/10/2025 06:00": parse_timestamp("2025-10-13 06:00"),
        "12/31/2025T06:00:01": parse_timestamp("2025-12-31 06:00:01"),
        "2026-03-08 02:30": parse_timestamp("2026-03-08 02:30"),
    }
    assert_function_outputs(spark, instants.parse_instant, cases)


def test_invalid_timestamps_parse_to_null(spark):
    invalid_cases = [
        "2026-02-30",
        "02/30/2026",
        "31/13/2025",
        "2025-1-1",
        " 2025-10-01",
        "2025-10-01\n",
    ]
    invalid_cases += [
        "2025-10-01 24:00",
        "2025-10-01 10",
        "2025-10-01 10:00:00Z",
        "2025",
        "now",
        "",
        None,
    ]
    assert set(apply_to_values(spark, instants.parse_instant, invalid_cases)) == {None}


def test_parses_numbers_strictly(spark):
    valid_cases = {
        "1": 1.0,
        "-1.5": -1.5,
        "+.5": 0.5,
        "2.": 2.0,
        "1e3": 1000.0,
        "1.5E-1": 0.15,
    }
    invalid_cases = dict.fromkeys(
        ["1,5", " 1", "1d", "0x10", "inf", "Infinity", ".", "1e", None]
    )
    assert_function_outputs(spark, parse_number, valid_cases | invalid_cases)


def test_slots_and_time_keys_ignore_daylight_saving(spark):
    def derive_time_fields(timestamp_col):
        time_key = instants.time_key(timestamp_col)
        return struct(
            instants.slot_start(instants.slot_number(timestamp_col)),
            time_key,
            instants.time_key_to_timestamp(time_key),
            instants.time_key_month_label(time_key),
            instants.month_label(timestamp_col),
            instants.format_timestamp(timestamp_col),
        )

    cases = {
        parse_timestamp("2026-03-08 02:44:59"): (
            parse_timestamp("2026-03-08 02:30"),
            202603080244,
            parse_timestamp("2026-03-08 02:44"),
            "2026-03",
            "2026-03",
            "08/03/2026 02:44",
        ),
        parse_timestamp("1969-12-31 23:59:59.5"): (
            parse_timestamp("1969-12-31 23:30"),
            196912312359,
            parse_timestamp("1969-12-31 23:59"),
            "1969-12",
            "1969-12",
            "31/12/1969 23:59",
        ),
        None: (None,) * 6,
    }
    assert_function_outputs(spark, derive_time_fields, cases, "timestamp_ntz")


def test_month_labels_include_only_months_starting_in_range():
    month_labels = instants.month_labels
    assert month_labels(date(2025, 11, 1), date(2026, 1, 1)) == [
        "2025-11",
        "2025-12",
        "2026-01",
    ]
    assert month_labels(date(2025, 12, 2), date(2026, 1, 31)) == ["2026-01"]
    assert month_labels(date(2026, 2, 1), date(2026, 1, 1)) == []


def test_canonical_normalizes_nan_and_negative_zero(spark):
    values = apply_to_values(spark, canonical, [NAN, -0.0, None, -1.5], "double")
    assert list(map(repr, values)) == ["None", "0.0", "None", "-1.5"]


def test_percent_rounds_half_to_even_and_is_null_for_zero_denominator(spark):
    ratios_df = create_literal_df(
        spark, [(1, 800), (3, 800), (107, 4000), (1, 0)], "part int, whole int"
    )
    assert collect_rows(ratios_df, rounded_percent("part", "whole")) == [
        (0.12,),
        (0.38,),
        (2.68,),
        (None,),
    ]


def test_missing_wind_violates_rule_but_other_missing_values_do_not(spark):
    plants_df = create_literal_df(
        spark,
        [
            (0.0, 0.0),
            (40.0, None),
            (8.0, NAN),
            (None, 1.0),
            (NAN, 1.0),
            (40.5, -1.0),
            (-1.0, 1.0),
        ],
        f"{WIND} double, {VERIFIED} double",
    )
    assert collect_rows(
        find_rule_violations(plants_df, plant_rules()),
        "rule_name",
        "observed",
        "limit_value",
    ) == [
        ("wind_out_of_range", None, None),
        ("wind_out_of_range", None, None),
        ("negative_generation", -1.0, 0.0),
        ("wind_out_of_range", 40.5, 40.0),
        ("wind_out_of_range", -1.0, 0.0),
    ]
    complexes_df = create_literal_df(
        spark,
        [(2.0, 2.0), (NAN, 1.0), (1.0, None), (3.0, 0.0)],
        f"{LIMITED_GENERATION} double, {REFERENCE_GENERATION} double",
    )
    assert collect_rows(
        find_rule_violations(complexes_df, complex_rules()), "observed", "limit_value"
    ) == [(3, 0)]
