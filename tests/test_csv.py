import csv
import io
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.support import assert_rows_equal, parse_timestamp, collect_rows
from windlake.errors import InvalidInputError, MissingTableError
from windlake.functions.instants import LENIENT_FORMATS
from windlake.schema import (
    COMPLEX_FEED,
    FILE_NAME,
    FLAG,
    LIMITED_GENERATION,
    PLANT_FEED,
    REFERENCE_GENERATION,
    RESTRICTION_DESCRIPTION,
)
from windlake.sources.csv_files import (
    consolidate_csv_files,
    list_csv_files,
    parse_files,
)
from windlake.sources.csv_lines import BYTE_ORDER_MARK, split_fields
from windlake.sources.registry import read_registry, require_unique_codes
from windlake.sources.scratch import create_literal_df

HEADER = "nom_usina;din_instante;val_geracaolimitada"


def consolidate_files(lake, files, timestamp_formats=None):
    raw_dir = Path(lake.raw_folder(COMPLEX_FEED))
    raw_dir.mkdir(parents=True)
    for name, text in files.items():
        (raw_dir / name).write_bytes(text.encode())
    quarantine = lake.quarantine(COMPLEX_FEED.name)
    parsed_df = consolidate_csv_files(
        lake.spark, str(raw_dir), COMPLEX_FEED, quarantine, timestamp_formats
    )
    return parsed_df, quarantine.read()


def test_aligns_columns_by_header_name(lake):
    parsed_df, rejected_df = consolidate_files(
        lake,
        {
            "a.csv": f"{BYTE_ORDER_MARK}{LIMITED_GENERATION};{REFERENCE_GENERATION}\r\n1;2\r\n",
            "b [2] 100%.csv": f'{RESTRICTION_DESCRIPTION};{REFERENCE_GENERATION};{LIMITED_GENERATION};{LIMITED_GENERATION}\n"x; ""y""";4;3;junk',
            "header_only.csv": f"{LIMITED_GENERATION}\n",
            "empty.csv": "",
            "a.csv.tmp": f"{LIMITED_GENERATION}\n9\n",
        },
    )
    assert parsed_df.columns == [
        FILE_NAME,
        *COMPLEX_FEED.columns,
        RESTRICTION_DESCRIPTION,
    ]
    assert_rows_equal(
        parsed_df.select(
            FILE_NAME, LIMITED_GENERATION, REFERENCE_GENERATION, RESTRICTION_DESCRIPTION
        ),
        [("a.csv", 1.0, 2.0, None), ("b [2] 100%.csv", 3.0, 4.0, 'x; "y"')],
    )
    assert rejected_df.isEmpty()


def test_every_line_is_parsed_or_quarantined(lake):
    # The malformed lines are synthetic.
    valid_lines = [
        " A ;13/10/2025;1e1",
        "",
        'NA;"";"null"',
        "short",
        " ",
        '"open;2025-10-01;1',
    ]
    malformed_lines = {
        "A;2025-10-01;1;": "too_many_fields",
        "A;2026-02-30;1,5": "bad_instant",
        "A;2025-10-01;1,5": "bad_number",
        HEADER: "bad_instant",
    }
    parsed_df, rejected_df = consolidate_files(
        lake,
        {
            "a.csv": "\n".join(
                [HEADER, *valid_lines, *malformed_lines, *malformed_lines]
            )
        },
    )
    assert_rows_equal(
        parsed_df.select(HEADER.split(";")),
        [
            (" A ", parse_timestamp("2025-10-13"), 10.0),
            (None, None, None),
            ("short", None, None),
            (" ", None, None),
            ("open;2025-10-01;1", None, None),
        ],
    )
    assert_rows_equal(
        rejected_df,
        [("a.csv", cause, line) for line, cause in malformed_lines.items()] * 2,
    )


def test_reads_hidden_files(lake):
    files = {
        name: f"{LIMITED_GENERATION}\n1\nx" for name in ("a.csv", "_b.csv", ".c é%.csv")
    }
    parsed_df, rejected_df = consolidate_files(lake, files)
    assert_rows_equal(
        parsed_df.select(FILE_NAME, LIMITED_GENERATION), [(name, 1.0) for name in files]
    )
    assert_rows_equal(rejected_df, [(name, "bad_number", "x") for name in files])


def test_repeated_header_with_only_string_columns_is_parsed_as_data(lake):
    parsed_df, rejected_df = consolidate_files(
        lake, {"a.csv": "nom_usina\nA\nnom_usina", "b.csv": "nom_usina"}
    )
    assert_rows_equal(
        parsed_df.select(FILE_NAME, "nom_usina"),
        [("a.csv", "A"), ("a.csv", "nom_usina")],
    )
    assert rejected_df.isEmpty()


def test_timestamp_formats_are_configurable(lake):
    valid_cases = {
        "1/2/2026": "2026-01-02",
        "13/2/2026T07:05": "2026-02-13 07:05",
        "2026-03-08 02:30:00.25": "2026-03-08 02:30:00.250",
        "2026-01-01T00:00:00.000001": "2026-01-01 00:00:00.000001",
    }
    invalid_cases = [
        "2026-1-2",
        "2026-02-30",
        "2026-01-01 00:00:00.",
        "2026-01-01 00:00:00.1234567",
    ]
    files = {"a.csv": "\n".join(["din_instante", *valid_cases, *invalid_cases])}
    parsed_df, rejected_df = consolidate_files(lake, files, LENIENT_FORMATS)
    assert_rows_equal(
        parsed_df.select("din_instante"),
        [(parse_timestamp(text),) for text in valid_cases.values()],
    )
    assert_rows_equal(
        rejected_df, [("a.csv", "bad_instant", text) for text in invalid_cases]
    )


def test_warns_when_plant_file_is_missing_flag_column(spark, tmp_path, caplog):
    (tmp_path / "bare.csv").write_text("ceg\n")
    parse_files(spark, list_csv_files(spark, str(tmp_path)), PLANT_FEED)
    assert "bare.csv" in caplog.text and FLAG in caplog.text


def test_renames_extra_columns_with_invalid_or_conflicting_names(lake):
    parsed_df, _ = consolidate_files(
        lake, {"a.csv": "nom_usina;NOM_USINA;a.b;;cause;file_name\n1;2;3;4;5;6"}
    )
    (row,) = parsed_df.collect()
    assert (row.file_name, row.nom_usina) == ("a.csv", "1")
    assert sorted(
        row[name] for name in parsed_df.columns if name.startswith("extra_")
    ) == list("23456")


def test_empty_directory_returns_empty_df_with_feed_schema(lake):
    parsed_df, rejected_df = consolidate_files(lake, {})
    assert parsed_df.drop(FILE_NAME).schema == COMPLEX_FEED.schema
    assert parsed_df.isEmpty() and rejected_df.isEmpty()


def test_split_fields_round_trips_csv_quoting(spark):
    rng = random.Random(1)
    records = [
        [
            "".join(rng.choices('a;" \\$é', k=rng.randrange(5)))
            for _ in range(rng.randrange(2, 6))
        ]
        for _ in range(500)
    ]
    records.append(["", 'a long; "quoted" remark ' * 5000])
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";").writerows(records)
    lines_df = create_literal_df(
        spark, [[line] for line in buffer.getvalue().splitlines()], "line string"
    )
    assert [
        fields for (fields,) in collect_rows(lines_df, split_fields(col("line")))
    ] == records


def test_reads_registry_columns_as_strings(spark, lake):
    lines = [
        f"{BYTE_ORDER_MARK}projeto;spe;ceg",
        '007;"a;""b""";000001-1',
        "ZEF;;000002-2",
        ";;",
    ]
    Path(lake.registry_file).write_bytes("\r\n".join(lines).encode())
    registry_df = read_registry(spark, lake.registry_file)
    assert collect_rows(registry_df) == [
        ("007", 'a;"b"', "000001-1"),
        ("ZEF", None, "000002-2"),
    ]
    require_unique_codes(registry_df)
    with pytest.raises(InvalidInputError, match="000001-1"):
        require_unique_codes(registry_df.union(registry_df))


def test_missing_or_malformed_registry_raises(spark, lake):
    with pytest.raises(MissingTableError):
        read_registry(spark, lake.registry_file)
    Path(lake.registry_file).write_text("projeto,spe,ceg\n")
    with pytest.raises(InvalidInputError, match="lacks"):
        read_registry(spark, lake.registry_file)
