"""End-to-end tests from CSV files to reports, using a small hand-computed dataset."""

from datetime import date, datetime
from pathlib import Path

import pytest

from tests.support import (
    assert_rows_equal,
    complex_feed,
    plant_feed,
    reading,
    make_registry,
    collect_rows,
)
from windlake import cli
from windlake.errors import InvalidInputError, MissingTableError, ProjectNotFoundError
from windlake.plans.build import refresh_analytic, run_build
from windlake.quality.audit import audit_warehouse, compute_completeness
from windlake.quality.integrity import check_key_integrity
from windlake.reports.generation import project_generation
from windlake.reports.projects import get_project_locations
from windlake.reports.requests import (
    build_generation_responses,
    build_restriction_responses,
)
from windlake.reports.restrictions import restrictions_by_reason
from windlake.schema import COMPLEX_FEED, YEAR_MONTH, PLANT_FEED, PROJECT, WIND
from windlake.sources.lake import (
    GENERATION_FACT,
    PLANT_DIMENSION,
    TIME_DIMENSION,
    Lake,
    Warehouse,
)
from windlake.sources.scratch import create_literal_df

PLANT_HEADER = (
    "id_subsistema;nom_conjuntousina;ceg;din_instante;"
    "val_ventoverificado;flg_dadoventoinvalido;val_geracaoestimada;val_geracaoverificada"
)

# All plants, names and readings are synthetic.
FILES = {
    "registry.csv": """projeto;spe;ceg
AAA;A01;000001-1
AAA;A02;000002-2
BBB;B01;000003-3
BBB;B02;000004-4
""",
    "raw/detalhamento/plants_2025_10.csv": f"""{PLANT_HEADER}
NE;Conj. São João;EOL.000001-1.01;2025-10-31 23:30:00;8.0;0;11.0;10.0
NE;Conj. São João;EOL.000002-2.01;2025-10-31 23:30:00;7.0;0;6.0;
NE;Conj. Serra-Azul;EOL.000003-3.01;2025-10-31 23:30:00;40.0;0;1.0;-1.0
S;Conj. Outro;EOL.999999-9.01;2025-10-31 23:30:00;5.0;0;2.0;2.0
S;Conj. Outro;-;2025-10-31 23:30:00;5.0;0;2.0;2.0
""",
    "raw/detalhamento/plants_2025_11.csv": f"""{PLANT_HEADER}
NE;Conj. São João;EOL.000001-1.01;31/10/2025 23:30;8;0.0;11.0;10.0
NE;Conj. São João;EOL.000001-1.01;2025-11-01;9.0;0;21.0;20.0
NE;Conj. São João;EOL.000001-1.01;2025-11-01 00:30:00;41.0;0;31.0;30.0
NE;Conj. São João;EOL.000002-2.01;2025-11-01 00:00:00;7.0;1;6.0;5.0
NE;Conj. São João;EOL.000002-2.01;2025-11-01 00:30:00;7.0;;6.0;5.0
NE;Conj. Serra-Azul;EOL.000003-3.01;2025-11-01 00:00:00;6.0;0;4.0;4.0
NE;Conj. Serra-Azul;EOL.000003-3.01;2025-11-01 00:30:00;6.0;0;8.0;8.0
""",
    "raw/usinas/complexes_2025_11.csv": f"""{";".join(COMPLEX_FEED.columns)}
CONJ. SAO JOAO;PIAUI;2025-10-31 23:30:00;12.0;20.0;ENE
CONJ. SAO JOAO;PIAUI;2025-11-01 00:00:00;;25.0;
CONJ. SAO JOAO;PIAUI;2025-11-01 00:30:00;50.0;40.0;CNF
CONJ SERRA AZUL;BAHIA;2025-10-31 23:30:00;;5.0;
CONJ SERRA AZUL;BAHIA;2025-11-01 00:00:00;4.0;6.0;ENE
CONJ SERRA AZUL;BAHIA;2025-11-01 00:30:00;;9.0;
CONJ. OUTRO;PARANA;2025-10-31 23:30:00;1.0;2.0;REL
""",
}

TOTALS = [
    ("detalhamento_consolidado", 9, 75.0),
    ("usinas_consolidado", 7, 67.0),
    ("detalhamento_final", 7, 71.0),
    ("usinas_final", 6, 66.0),
    ("dataset_analitico", 7, 71.0),
    ("dim_tempo", 3, None),
    ("dim_conjunto", 2, None),
    ("dim_spe", 3, None),
    ("fato_geracao_spe", 7, 71.0),
    ("facto_restricao_conjunto", 6, 66.0),
]


def write_files(root, files):
    for name, text in files.items():
        path = Path(root) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())


@pytest.fixture(scope="module")
def built_lake(spark, tmp_path_factory):
    return Lake(spark, str(tmp_path_factory.mktemp("lake")))


@pytest.fixture(scope="module")
def report(built_lake):
    write_files(built_lake.root, FILES)
    return run_build(built_lake)


@pytest.fixture
def warehouse(built_lake, report):
    return built_lake.warehouse()


def make_requests(spark, report_type, *request_params):
    return create_literal_df(
        spark,
        [
            (request_id, report_type, *params)
            for request_id, params in enumerate(request_params)
        ],
        "request_id long, report string, project_id string, start_date string, end_date string, "
        "agregacao string",
    )


def test_audit_reports_failed_checks_without_raising(warehouse):
    assert_rows_equal(
        audit_warehouse(warehouse).filter("check_name != 'schema'"),
        [
            ("freshness", "dim_tempo", 202511010030, False),
            ("rule", "negative_generation", 1, False),
            ("rule", "wind_out_of_range", 1, False),
            ("rule", "limit_over_reference", 1, False),
            ("completeness", "AAA", 400 / 6, False),
            ("completeness", "BBB", 100, True),
        ],
    )
    lenient_audit_df = audit_warehouse(
        warehouse, threshold=60, fresh_from=date(2024, 12, 1)
    )
    assert_rows_equal(
        lenient_audit_df.filter("NOT passed").select("check_name"), [("rule",)] * 3
    )
    assert_rows_equal(
        compute_completeness(warehouse),
        [("AAA", 6, 4, 66.67, True), ("BBB", 3, 3, 100, False)],
    )


def test_audit_continues_after_missing_table_and_column(spark, lake, warehouse):
    def load_corrupted_table(name):
        source = lake.warehouse() if name == TIME_DIMENSION else warehouse
        return source.table(name).drop(WIND)

    audit_df = audit_warehouse(Warehouse(spark, load_corrupted_table))
    assert_rows_equal(
        audit_df.filter("NOT passed").select("check_name", "subject", "observed"),
        [
            ("load", "dim_tempo", None),
            ("schema", WIND, 0),
            ("rule", "negative_generation", 1),
            ("rule", "wind_out_of_range", 7),
            ("rule", "limit_over_reference", 1),
        ],
    )


def test_integrity_check_finds_duplicate_keys_and_orphaned_facts(spark, warehouse):
    def load_corrupted_table(name):
        df = warehouse.table(name)
        return df.union(df).filter("id_spe != 1") if name == PLANT_DIMENSION else df

    assert_rows_equal(
        check_key_integrity(Warehouse(spark, load_corrupted_table))
        .filter("NOT passed")
        .drop("passed"),
        [
            (PLANT_DIMENSION, "unique", "id_spe", 4, 2),
            (PLANT_DIMENSION, "unique", "ceg", 4, 2),
            (GENERATION_FACT, "foreign", "fk_spe", 7, 3),
        ],
    )


def test_projects_are_listed_in_order(spark, warehouse):
    assert collect_rows(get_project_locations(warehouse)) == [
        ("AAA", "PIAUI", "NE"),
        ("BBB", "BAHIA", "NE"),
    ]
    warehouse.create_views()
    assert (
        spark.sql(
            "SELECT * FROM fato_geracao_spe JOIN dim_spe ON fk_spe = id_spe"
        ).count()
        == 7
    )


def test_generation_by_month_and_day(warehouse):
    expected_monthly = [(2025, 10, 10.0), (2025, 11, 50.0)]
    assert collect_rows(project_generation(warehouse, "aaa")) == expected_monthly
    assert (
        collect_rows(project_generation(warehouse, "AAA", "", "", grain="semanal"))
        == expected_monthly
    )
    until_midnight_df = project_generation(
        warehouse, "AAA", end=date(2025, 11, 1), grain="diario"
    )
    assert collect_rows(until_midnight_df) == [
        (2025, 10, 31, 10.0),
        (2025, 11, 1, 20.0),
    ]
    for start_after_midnight in (
        "2025-11-01 00:00:01",
        datetime(2025, 11, 1, microsecond=1),
    ):
        assert collect_rows(
            project_generation(warehouse, "AAA", start_after_midnight)
        ) == [(2025, 11, 30)]
    assert project_generation(warehouse, "AAA", "2026-01-01").isEmpty()


def test_generation_report_uses_predicate_pushdown(warehouse, capsys):
    project_generation(warehouse, "BBB", "2025-11-01").explain("formatted")
    pushed_filters = [
        line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line
    ]
    assert "GreaterThanOrEqual(fk_spe,3)" in pushed_filters[0]
    assert "GreaterThanOrEqual(fk_tempo,202511010000)" in pushed_filters[0]


def test_restrictions_by_reason(warehouse):
    expected_unfiltered = [("CNF", 0.5, 25.0), ("ENE", 1.0, 8.0)]
    assert collect_rows(restrictions_by_reason(warehouse)) == expected_unfiltered
    assert collect_rows(restrictions_by_reason(warehouse, "")) == expected_unfiltered
    assert collect_rows(restrictions_by_reason(warehouse, "bbb")) == [("ENE", 0.5, 2.0)]
    assert restrictions_by_reason(warehouse, "bbb", end="2025-10-01").isEmpty()


@pytest.mark.parametrize("ask", [project_generation, restrictions_by_reason])
def test_reports_raise_on_invalid_arguments_or_missing_tables(lake, warehouse, ask):
    with pytest.raises(ProjectNotFoundError):
        ask(warehouse, "CCC", "yesterday")
    with pytest.raises(InvalidInputError):
        ask(warehouse, "AAA", "yesterday")
    with pytest.raises(MissingTableError, match="dim_spe|facto_restricao_conjunto"):
        ask(lake.warehouse(), "AAA")


def test_batch_returns_status_per_request(spark, warehouse):
    request_params = [
        ("aaa", "10/31/2025 23:30:01", "", "diario"),
        ("AAA ", "ontem", None, None),
        (None, None, None, None),
        ("AAA", None, "ontem", None),
        ("AAA", "2025-11-02", "2025-10-01", None),
    ]
    assert_rows_equal(
        build_generation_responses(
            warehouse, make_requests(spark, "generation", *request_params)
        ),
        [
            (0, "ok", 2025, 11, 1, 50.0),
            (1, "not_found", None, None, None, None),
            (2, "not_found", None, None, None, None),
            (3, "bad_date", None, None, None, None),
            (4, "empty", None, None, None, None),
        ],
    )
    assert_rows_equal(
        build_restriction_responses(
            warehouse, make_requests(spark, "restrictions", *request_params)
        ),
        [
            (0, "ok", "CNF", 0.5, 25.0),
            (1, "not_found", None, None, None),
            (2, "ok", "CNF", 0.5, 25.0),
            (2, "ok", "ENE", 1.0, 8.0),
            (3, "bad_date", None, None, None),
            (4, "empty", None, None, None),
        ],
    )


def test_cli_build_is_idempotent(spark, built_lake, report, tmp_path):
    assert (
        cli.main(["build", built_lake.root, "--output", str(tmp_path / "totals")]) == 0
    )
    assert_rows_equal(spark.read.parquet(str(tmp_path / "totals")), TOTALS)


def test_cli_prints_reports_and_errors(built_lake, report, capsys):
    assert (
        cli.main(["generation", built_lake.root, "bbb", "--start", "2025-11-01"]) == 0
    )
    assert "|2025|11 |12.0" in capsys.readouterr().out
    assert cli.main(["restrictions", built_lake.root, "--project", "ccc"]) == 1
    assert "'ccc' has no restriction facts" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("command", "row"),
    [
        ("audit", "|rule|negative_generation|1.0|false|"),
        ("coverage", "|usinas|2025-10|0|true|"),
        ("ingest", "|plants_2025_10.csv|detalhamento|5|0|"),
        ("integrity", "|dim_spe|unique|ceg|3|0|true|"),
        ("mapping", "|EOL.000003-3.01|BBB|"),
        ("projects", "|AAA|PIAUI|NE|"),
        ("rows", "|AAA|4|"),
    ],
)
def test_cli_commands_that_take_only_lake_root(
    built_lake, report, capsys, command, row
):
    assert cli.main([command, built_lake.root]) == 0
    assert row in capsys.readouterr().out.replace(" ", "")


def test_cli_commands_that_read_input_tables(lake, messy_folder, capsys):
    assert cli.main(["land", lake.root, messy_folder, "--start", "2026-02-01"]) == 0
    assert Path(lake.raw_folder(COMPLEX_FEED), "usinas_1.csv").is_file()
    assert cli.main(["query", messy_folder, "cleaning_report"]) == 0
    assert "|usinas|750|" in capsys.readouterr().out.replace(" ", "")


def test_refresh_removes_stale_month_partitions(spark, lake):
    registry_df = make_registry(spark, {1: "007", 2: ""})
    retained_rows = [reading(1, "2026-01-31"), reading(2, None)]
    for rows in ([*retained_rows, reading(1, "2026-02-01")], retained_rows):
        feeds = {
            PLANT_FEED: plant_feed(spark, *rows),
            COMPLEX_FEED: complex_feed(spark),
        }
        refresh_analytic(lake, feeds, registry_df)
    assert_rows_equal(
        lake.read_analytic().select(PROJECT, YEAR_MONTH),
        [("007", "2026-01"), ("", None)],
    )
    assert not list(Path(lake.root).rglob("ano_mes=2026-02"))
