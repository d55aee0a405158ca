"""Small, made-up input tables in which nulls, ties, repeats and conflicts are the rule."""

import random
import unicodedata
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import code, core
from windlake.schema import FEEDS
from windlake.sources.inputs import TABLE_SCHEMAS

NAN = float("nan")

PROJECTS = {
    1: "ZEF",
    2: "ZEF",
    3: "007",
    4: "Zef",
    5: "A/B",
    6: "",
    7: "007",
    20: "SILENT",
}
CODES = [
    *map(code, range(1, 10)),
    f" eol.{core(1)}.2",
    f"{code(9)} / {code(2)}",
    "-",
    "",
    None,
]
PLANT_FEED_NAMES = [
    "São João Ⅱ",
    "SAO JOAO II",
    "Nº 1",
    "Açude",
    "Vale",
    "-.-",
    "",
    None,
]
COMPLEX_FEED_NAMES = [
    "sao-joão ii",
    unicodedata.normalize("NFD", "AÇUDE"),
    "N1",
    "N 1",
    "VALLE",
]
COMPLEX_FEED_NAMES += ["Far away", "?", None]
FILE_MONTHS = [date(2025, 9, 1), date(2026, 2, 1), date(2026, 2, 15), date(2026, 3, 1)]

# Month ends, a report bound and a daylight-saving gap, around which the instants cluster.
ANCHOR_TIMESTAMPS = [
    datetime(2026, 2, 1),
    datetime(2026, 3, 1),
    datetime(2026, 3, 2),
    datetime(2026, 3, 8),
]


def write_messy_inputs(folder: Path, seed: int) -> str:
    rng = random.Random(seed)
    files, lines = _random_files_and_lines(rng)
    rows = {
        "plant_readings": _add_duplicates(
            rng, [_random_plant_row(rng) for _ in range(900)]
        ),
        "complex_readings": _add_duplicates(
            rng, [_random_complex_row(rng) for _ in range(500)]
        ),
        "plant_registry": [
            (core(plant), project, None) for plant, project in PROJECTS.items()
        ],
        "feed_files": files,
        "feed_lines": lines,
        "report_requests": [_random_request(rng, number) for number in range(300)],
    }
    return write_inputs(folder, rows)


def write_inputs(folder: Path, rows: dict[str, list[tuple]]) -> str:
    """Write all input tables while a session is active; those not in `rows` are empty."""
    for table, declared in TABLE_SCHEMAS.items():
        struct = StructType.fromDDL(declared) if isinstance(declared, str) else declared
        schema = to_arrow_schema(struct)
        records = [
            dict(zip(schema.names, row, strict=True)) for row in rows.get(table, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{table}.parquet"
        )
    return str(folder)


def _random_timestamp(rng):
    if rng.random() < 0.03:
        return None
    off_grid = rng.choice([0] * 8 + [20, 40, 600])
    return rng.choice(ANCHOR_TIMESTAMPS) + timedelta(
        minutes=30 * rng.randrange(-8, 8), seconds=off_grid
    )


def _random_power(rng):
    return rng.choice([None, NAN, 0.0, -0.0, -1.5, 2.0, 2.0, 7.25, 30.0])


def _random_plant_row(rng):
    plant_code = rng.choice([code(1)] * 7 + CODES)
    wind = rng.choice([None, NAN, -1.0, 0.0, 40.0, 40.5] + [6.0] * 30)
    flag = rng.choice([0.0] * 9 + [1.0, None, NAN])
    name = rng.choice(PLANT_FEED_NAMES)
    subsystem = rng.choice(["NE", "S", None])
    return (
        plant_code,
        name,
        subsystem,
        _random_timestamp(rng),
        wind,
        flag,
        _random_power(rng),
        _random_power(rng),
    )


def _random_complex_row(rng):
    name = rng.choice(COMPLEX_FEED_NAMES)
    state = rng.choice(["BAHIA", "PIAUÍ", "", None])
    reason = rng.choice(
        ["ENE", "ENE", "ENE", "CNF", "CNF ", "REL", "ene", "", None, None]
    )
    return (
        name,
        state,
        _random_timestamp(rng),
        _random_power(rng),
        _random_power(rng),
        reason,
    )


def _add_duplicates(rng, rows):
    return [
        (*row, rng.choice(FILE_MONTHS))
        for row in rows + rng.choices(rows, k=len(rows) // 2)
    ]


def _random_files_and_lines(rng):
    files, lines = [], []
    for feed, make_row in zip(
        FEEDS, (_random_plant_row, _random_complex_row), strict=True
    ):
        for number, suffix in enumerate([".csv", ".csv", " b.csv", ".csv.tmp"]):
            name = f"{feed.name}_{number}{suffix}"
            header = rng.sample(
                [*feed.columns, "dsc_restricao"], len(feed.columns) + (number == 0)
            )
            published_at = datetime(2026, 1, rng.randrange(5, 15))
            files.append(
                (name, feed.name, FILE_MONTHS[number], published_at, ";".join(header))
            )
            for _ in range(80):
                values = dict(zip(feed.columns, make_row(rng), strict=True))
                fields = [
                    _format_csv_field(rng, values.get(column, 'a; "b"'))
                    for column in header
                ]
                fields = rng.choice(
                    [fields] * 12 + [fields[:3], [*fields, ""], [], header]
                )
                lines.append((len(lines), name, ";".join(fields)))
    return files, lines


def _format_csv_field(rng, value):
    if value is None:
        return rng.choice(["", "NA", "None"])
    if isinstance(value, datetime):
        value = value.strftime(
            rng.choice(["%Y-%m-%dT%H:%M:%S", "%m/%d/%Y %H:%M", "%d/%m/%Y"])
        )
    text = "3,5" if rng.random() < 0.01 else str(value)
    return (
        '"' + text.replace('"', '""') + '"'
        if ";" in text or rng.random() < 0.1
        else text
    )


def _random_request(rng, number):
    def bound():
        unusual = rng.choice([None, "", "ontem", "2026-03-01", "13/02/2026"])
        return rng.choice([unusual, str(_random_timestamp(rng))])

    project = rng.choice(["zef", "ZEF", " ZEF", "007", "a/b", "silent", "", None])
    report = rng.choice(["generation", "restrictions"])
    return (
        number,
        report,
        project,
        bound(),
        bound(),
        rng.choice(["diario", "Diario", None]),
    )
