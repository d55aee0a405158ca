"""Check that full reading rows are shuffled as rarely as possible, into size-based partitions."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.messy_inputs import write_inputs
from tests.support import (
    assert_rows_equal,
    complex_feed,
    core,
    plant_feed,
    reading,
    make_registry,
    restriction,
)
from windlake.analytics.losses import allocate_losses
from windlake.analytics.output import (
    interpolate_output_gaps,
    duration_curves,
    market_share,
)
from windlake.analytics.wind import binned_power_curves
from windlake.models.anomalies import score_plant_days
from windlake.models.clustering import compute_daily_profiles
from windlake.models.power import predict_output
from windlake.models.weibull import fit_weibull
from windlake.operators.joining import build_analytic_rows
from windlake.operators.medians import summarize_with_median
from windlake.operators.timeline import BLOCK_SLOTS, find_repeated_slot_maxima
from windlake.periods import LATEST_MONTH
from windlake.plans.build import (
    clean_stage,
    join_stage,
    model_stage,
    refresh_analytic,
    scope_stage,
)
from windlake.plans.merges import upsert_readings
from windlake.plans.queries import dimensional_model
from windlake.quality.overcount import compute_energy_overcount
from windlake.schema import (
    CODE,
    COMPLEX_FEED,
    COMPLEX_FK,
    ESTIMATED,
    INSTANT,
    LIMITED_GENERATION,
    PLANT_FEED,
    PLANT_FK,
    PROJECT,
    TIME_FK,
    VERIFIED,
    WIND,
)
from windlake.sources.lake import GENERATION_FACT
from windlake.sources.scratch import create_literal_df
from windlake.streaming.readings import start_restricted_readings
from windlake.streaming.runtime import StreamTarget, read_deliveries

REPARTITION_BY_NUM = "REPARTITION_BY_NUM"


@pytest.fixture
def shuffles(monkeypatch, capsys):
    """Return a function that lists the origin of each shuffle of full reading rows.

    It inspects the plans of the given DataFrames and of the Parquet writes since its last call.
    Pass `input_columns` to list the shuffles whose input has those columns instead.
    """
    write_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **options):
        writer._df.explain("formatted")
        write_parquet(writer, *args, **options)

    def get_shuffles(
        *dfs, pattern=r".*, ([A-Z_]+), \[plan_id", input_columns=(f"{CODE}#", ESTIMATED)
    ):
        for df in dfs:
            df.explain("formatted")
        exchange_pattern = rf"\) Exchange\nInput (.*)\nArguments: {pattern}"
        matches = re.findall(exchange_pattern, capsys.readouterr().out)
        return [
            origin
            for columns, origin in matches
            if all(name in columns for name in input_columns)
        ]

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return get_shuffles


@pytest.fixture
def plants(spark):
    return plant_feed(
        spark, reading(), reading(), reading(1, "2026-03-01", month="2026-03")
    )


@pytest.fixture
def complexes(spark):
    return complex_feed(spark, restriction(month="2026-03"))


@pytest.fixture
def feeds(plants, complexes):
    return {PLANT_FEED: plants, COMPLEX_FEED: complexes}


@pytest.fixture
def registry(spark):
    return make_registry(spark, {1: "A"})


def test_score_plant_days_shuffles_once(plants, complexes, shuffles):
    assert shuffles(score_plant_days(plants, complexes)) == [REPARTITION_BY_NUM]


def test_repeated_slot_maxima_keeps_only_candidate_repeats(spark):
    expected = [(5, 2.0), (6, 2.0), (BLOCK_SLOTS - 1, 7.0), (BLOCK_SLOTS, 7.0)]
    slots = [("a", *slot) for slot in [*expected, (4, 1.0), (6, 1.0), (7, 3.0)]]
    df = create_literal_df(spark, slots, "key string, slot_no long, value double")
    assert_rows_equal(
        find_repeated_slot_maxima(df, ["key"], "value").drop("key"), expected
    )


def test_streaming_join_shuffles_only_to_log_and_join(
    spark, tmp_path, feeds, registry, shuffles
):
    for feed, df in feeds.items():
        df.write.parquet(f"{tmp_path}/{feed.name}")
    streams = (
        read_deliveries(spark, feed, f"{tmp_path}/{feed.name}") for feed in feeds
    )
    target = StreamTarget(spark, f"{tmp_path}/job")
    start_restricted_readings(*streams, registry, target).awaitTermination()
    assert shuffles() == [REPARTITION_BY_NUM, "ENSURE_REQUIREMENTS"]
    assert_rows_equal(target.read().select(LIMITED_GENERATION), [(4.0,)])


def test_allocate_losses_reuses_join_shuffle(plants, complexes, registry, shuffles):
    allocations = allocate_losses(plants, complexes, registry)
    assert shuffles(
        allocations, pattern=r"hashpartitioning\((\w+)#\d+, \w+#\d+, \d"
    ) == [INSTANT]
    assert_rows_equal(allocations, [("A", "2026-02", "ENE", 2.0)])


def test_join_deduplicates_in_one_shuffle_and_keeps_equal_matches(
    spark, registry, shuffles
):
    instants = ["2026-02-01", None]
    duplicates = [
        reading(1, ts, month=month)
        for ts in instants
        for month in ("2026-02", "2026-03")
    ]
    restrictions = [
        restriction(ts, limited=limited) for ts in instants for limited in (None, 0.0)
    ]
    df = build_analytic_rows(
        plant_feed(spark, *duplicates), complex_feed(spark, *restrictions), registry
    )
    assert shuffles(df) == [REPARTITION_BY_NUM]
    assert_rows_equal(df.select(LIMITED_GENERATION), [(0.0,)] * 4)


def test_join_stage_writes_without_extra_shuffle(lake, feeds, registry, shuffles):
    clean_stage(lake, feeds)
    scope_stage(lake, registry)
    shuffles()
    assert join_stage(lake).rows_before == 2
    assert shuffles() == [REPARTITION_BY_NUM]


def test_stream_limits_split_size_and_shuffles_log_once(
    spark, tmp_path, plants, shuffles
):
    session = spark.newSession()
    log = StreamTarget(session, str(tmp_path)).log("readings")
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "16m"
    assert [log.new_rows(plants, batch_id).count() for batch_id in range(2)] == [2, 0]
    assert shuffles() == [REPARTITION_BY_NUM] * 2


def test_refresh_cleans_joins_and_writes_in_one_shuffle(
    lake, feeds, registry, shuffles
):
    report = refresh_analytic(lake, feeds, registry)
    assert (report.rows_before, report.rows_after, report.unmatched) == (2, 2, 1)
    assert shuffles() == [REPARTITION_BY_NUM]


def test_clean_stage_repartitions_once(lake, feeds, shuffles):
    assert clean_stage(lake, feeds)[PLANT_FEED.name].duplicates == 1
    assert shuffles() == [REPARTITION_BY_NUM]


def test_power_curves_shuffle_readings_once(plants, complexes, shuffles):
    assert shuffles(binned_power_curves(plants, complexes)) == [REPARTITION_BY_NUM]


def test_upsert_ranks_and_writes_in_one_shuffle(lake, plants, shuffles):
    for _ in range(2):
        assert upsert_readings(lake, plants).count() == 2
        assert shuffles() == [REPARTITION_BY_NUM]


def test_training_and_prediction_readings_are_each_shuffled_once(
    plants, complexes, shuffles
):
    assert (
        shuffles(predict_output(plants, complexes, LATEST_MONTH))
        == [REPARTITION_BY_NUM] * 2
    )


def test_gap_interpolation_repartitions_once(plants, shuffles):
    assert shuffles(interpolate_output_gaps(plants)) == [REPARTITION_BY_NUM]


def test_weibull_fit_repartitions_once(plants, shuffles):
    assert shuffles(fit_weibull(plants)) == [REPARTITION_BY_NUM]


def test_market_share_repartitions_once(plants, registry, shuffles):
    assert shuffles(market_share(plants, registry)) == [REPARTITION_BY_NUM]


def test_daily_profiles_repartition_once(plants, shuffles):
    assert shuffles(compute_daily_profiles(plants)) == [REPARTITION_BY_NUM]


def test_duration_curves_repartition_once(plants, shuffles):
    assert shuffles(duration_curves(plants)) == [REPARTITION_BY_NUM]


def test_dimensional_model_shuffles_feed_rows_once(spark, tmp_path, shuffles):
    tables = {
        "plant_readings": [reading()] * 2,
        "plant_registry": [(core(1), "A", None)],
    }
    assert dimensional_model(spark, write_inputs(tmp_path, tables)).count() == 1
    assert shuffles() == [REPARTITION_BY_NUM]


def test_energy_overcount_repartitions_once(plants, complexes, registry, shuffles):
    assert shuffles(compute_energy_overcount(plants, complexes, registry)) == [
        REPARTITION_BY_NUM
    ]


def test_generation_facts_are_sorted_and_written_without_shuffle(
    spark, tmp_path, lake, complexes, shuffles
):
    rows = [reading(plant, f"2026-02-0{day}") for day in (2, 1) for plant in (2, 1)]
    feeds = {PLANT_FEED: plant_feed(spark, *rows), COMPLEX_FEED: complexes}
    refresh_analytic(lake, feeds, make_registry(spark, {1: "A", 2: "A"}))
    shuffles()
    assert model_stage(lake).n_rows[GENERATION_FACT] == 4
    assert shuffles(input_columns=[VERIFIED]) == []
    (file,) = tmp_path.glob(f"warehouse/{GENERATION_FACT}/*/*.parquet")
    keys = [(fact[PLANT_FK], fact[TIME_FK]) for fact in pq.read_table(file).to_pylist()]
    assert keys == sorted(keys)


def test_projects_sharing_a_complex_are_joined_in_one_shuffle(spark, lake, shuffles):
    limits = {"2026-01-31": 1.0, "2026-03-01": 2.0, "2026-03-31": 3.0, None: 4.0}
    unmatched = [restriction("2026-01-30"), restriction("2026-01-31 00:30")]
    complexes = [
        restriction(instant, limited=mw) for instant, mw in limits.items()
    ] + unmatched
    plants = [
        *(reading(1, instant) for instant in limits),
        reading(2, None),
        reading(2),
    ]
    feeds = {
        PLANT_FEED: plant_feed(spark, *plants),
        COMPLEX_FEED: complex_feed(spark, *complexes),
    }
    refresh_analytic(lake, feeds, make_registry(spark, {1: "A", 2: "B"}))
    assert shuffles(input_columns=[PROJECT, INSTANT]) == [REPARTITION_BY_NUM]
    expected = [*(("A", mw) for mw in limits.values()), ("B", 4.0), ("B", None)]
    assert_rows_equal(
        lake.read_analytic().select(PROJECT, LIMITED_GENERATION), expected
    )


def test_medians_above_broadcast_threshold_do_not_shuffle_input_rows(
    spark, tmp_path, shuffles
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    points = [(key, key + step / 7) for key in range(20_000) for step in (2, 0, 1)]
    create_literal_df(session, points, "key long, value double").write.parquet(
        f"{tmp_path}/points"
    )
    medians = summarize_with_median(
        session.read.parquet(f"{tmp_path}/points"), ["key"], "value"
    )
    assert shuffles(medians, input_columns=["[2]: [key#", "value#"]) == []
    assert_rows_equal(medians, [(key, 3, key + 1 / 7) for key in range(20_000)])


def test_weibull_fit_does_not_reshuffle_after_deduplication(
    spark, monkeypatch, shuffles
):
    monkeypatch.setattr("windlake.operators.frames.MAX_TASK_ROWS", 20)
    rows = [reading(1, f"2026-01-{day:02d}", wind=float(day)) for day in range(1, 32)]
    fits = fit_weibull(plant_feed(spark, *rows, *rows))
    assert shuffles(fits, input_columns=[WIND]) == [REPARTITION_BY_NUM]
    assert_rows_equal(fits.select("n_rows", "mean_wind"), [(31, 16.0)])


def test_facts_join_one_stored_dimension_at_a_time(spark, tmp_path, shuffles):
    tables = {"plant_readings": [reading()], "plant_registry": [(core(1), "A", None)]}
    facts = dimensional_model(spark, write_inputs(tmp_path, tables))
    join_keys = re.findall(
        r"Join Inner, \((\w+)#", str(facts._jdf.queryExecution().optimizedPlan())
    )
    assert join_keys == [TIME_FK, COMPLEX_FK, PLANT_FK]
    assert shuffles(facts, input_columns=[PLANT_FK]) == []
