"""Test the streaming jobs, including restarts after the last batch's commit is lost."""

from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pytest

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
from windlake.errors import InvalidInputError
from windlake.schema import (
    COMPLEX_FEED,
    LIMITED_GENERATION,
    PLANT_FEED,
    RESTRICTION_DESCRIPTION,
    VERIFIED,
)
from windlake.streaming import monitors, readings
from windlake.streaming.ingest import FileIngest
from windlake.streaming.runtime import StreamTarget, read_deliveries

NAN = float("nan")


class FileStreamSource:
    """A file source for a feed in which each delivery becomes one micro-batch."""

    def __init__(self, spark, folder, feed, make_df):
        folder.mkdir()
        self.stream = read_deliveries(spark, feed, str(folder), max_files_per_batch=1)
        self._spark = spark
        self._folder = str(folder)
        self._make_rows = make_df

    def deliver(self, *rows):
        self._make_rows(self._spark, *rows).coalesce(1).write.parquet(
            self._folder, mode="append"
        )


@pytest.fixture
def plants(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "plants", PLANT_FEED, plant_feed)


@pytest.fixture
def complexes(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "complexes", COMPLEX_FEED, complex_feed)


@pytest.fixture
def target(spark, tmp_path):
    return StreamTarget(spark, str(tmp_path / "job"), partitions=2)


@pytest.fixture
def registry(spark):
    return make_registry(spark, {1: "007", 2: "007", 3: "ZEF"})


def simulate_crash_before_commit(query, target):
    """Delete the last checkpoint commit, as if the job crashed right after writing that batch."""
    query.awaitTermination()
    commits_dir = Path(target.folder) / "progress" / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    for commit_file in commits_dir.glob(f"*{last_commit.name}*"):
        commit_file.unlink()


def test_deduplicates_across_batches_and_restarts(plants, target):
    plants.deliver(reading(verified=None), reading(flag=1.0))
    plants.deliver(reading(verified=0.0), reading(instant=None))
    simulate_crash_before_commit(readings.start_cleaning(plants.stream, target), target)
    plants.deliver(reading(verified=NAN, month="2027-01"), reading(verified=-0.0))
    readings.start_cleaning(plants.stream, target).awaitTermination()
    assert_rows_equal(target.read().select(VERIFIED), [(0.0,), (0.0,), (9.0,)])


def test_job_with_trigger_interval_keeps_running(spark, complexes, tmp_path):
    target = StreamTarget(spark, str(tmp_path / "job"), interval="100 milliseconds")
    query = readings.start_cleaning(complexes.stream, target)
    try:
        for limited in (1.0, None, 1.0):
            complexes.deliver(restriction(limited=limited))
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(target.read().select(LIMITED_GENERATION), [(1.0,), (0.0,)])


def test_state_store_config_does_not_leak_into_session(spark, plants, registry, target):
    original_conf = spark.conf.getAll
    plants.deliver(reading())
    query = monitors.start_plant_freshness(plants.stream, registry, target)
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert state_operator.numShufflePartitions == 2
    assert any(metric.startswith("rocksdb") for metric in state_operator.customMetrics)
    assert spark.conf.getAll == original_conf


def test_late_row_updates_its_daily_total(plants, registry, target):
    plants.deliver(
        reading(1, "2025-10-01"), reading(1, "2025-10-02"), reading(3, "2025-11-01")
    )
    plants.deliver(reading(2, "2025-10-01"), reading(9), reading(1, None))
    simulate_crash_before_commit(
        readings.start_daily_generation(plants.stream, registry, target), target
    )
    plants.deliver(reading(1, "2025-10-01"), reading(1, "2025-10-01", verified=1.0))
    readings.start_daily_generation(plants.stream, registry, target).awaitTermination()
    assert_rows_equal(
        target.read(),
        [
            ("007", date(2025, 10, 1), 3, 19.0),
            ("007", date(2025, 10, 2), 1, 9.0),
            ("ZEF", date(2025, 11, 1), 1, 9.0),
        ],
    )


def test_stream_join_matches_rows_in_either_arrival_order(
    plants, complexes, registry, target
):
    def start_query():
        return readings.start_restricted_readings(
            plants.stream, complexes.stream, registry, target
        )

    plants.deliver(reading(1, "2025-10-01"), reading(1, "2025-11-01", name=None))
    complexes.deliver(restriction("2025-11-01"), restriction("2025-11-01", name=None))
    simulate_crash_before_commit(start_query(), target)
    plants.deliver(reading(3, "2025-11-01"), reading(1, "2025-10-01"))
    complexes.deliver(
        restriction("2025-10-01", limited=None),
        restriction("2025-10-01", reason=None),
        restriction("2025-11-01"),
    )
    start_query().awaitTermination()
    assert_rows_equal(
        target.read(),
        [
            ("007", code(1), parse_timestamp("2025-10-01"), 10.0, 9.0, 0.0, "ENE"),
            ("ZEF", code(3), parse_timestamp("2025-11-01"), 10.0, 9.0, 4.0, "ENE"),
        ],
    )


def test_alerts_are_aggregated_by_rule_subject_and_day(plants, complexes, target):
    day = date(2026, 2, 1)
    midnight = parse_timestamp("2026-02-01")
    noon = parse_timestamp("2026-02-01 12:00")
    plants.deliver(reading(None, noon, wind=41.0, verified=-1.0), reading(wind=None))
    complexes.deliver(restriction(reference=None), restriction())
    simulate_crash_before_commit(
        monitors.start_rule_alerts(plants.stream, complexes.stream, target), target
    )
    plants.deliver(reading(None, midnight, wind=-1.0), reading(wind=99.0, flag=1.0))
    complexes.deliver(restriction(reference=NAN), restriction(reference=0.0))
    monitors.start_rule_alerts(
        plants.stream, complexes.stream, target
    ).awaitTermination()
    assert_rows_equal(
        target.read(),
        [
            ("negative_generation", None, day, 1, noon, noon),
            ("wind_out_of_range", None, day, 2, midnight, noon),
            ("limit_over_reference", "CONJSERRA", day, 2, midnight, midnight),
        ],
    )


def test_late_row_merges_two_sessions(complexes, target):
    def deliver_restrictions(*times):
        complexes.deliver(*(restriction(f"2026-03-08 {time}") for time in times))

    def session_row(start, end, n_slots):
        return (
            "CONJSERRA",
            parse_timestamp(f"2026-03-08 {start}"),
            parse_timestamp(f"2026-03-08 {end}"),
            n_slots,
        )

    deliver_restrictions("00:00", "01:10", "02:30", "04:00")
    simulate_crash_before_commit(
        monitors.start_curtailment_sessions(complexes.stream, target), target
    )
    last_session = session_row("04:00", "04:30", 1)
    assert_rows_equal(
        target.read(),
        [
            session_row("00:00", "01:30", 2),
            session_row("02:30", "03:00", 1),
            last_session,
        ],
    )
    deliver_restrictions("01:30", "01:31", "00:00")
    monitors.start_curtailment_sessions(complexes.stream, target).awaitTermination()
    assert_rows_equal(target.read(), [session_row("00:00", "03:00", 4), last_session])


@pytest.mark.parametrize(
    "slots",
    [
        ("2026-01-31 23:00", "2026-02-01 00:00"),
        ("2026-02-01 00:30", "2026-01-31 23:30"),
    ],
)
def test_session_extends_across_month_boundary_in_either_direction(
    complexes, target, slots
):
    for slot in slots:
        complexes.deliver(restriction(slot))
    simulate_crash_before_commit(
        monitors.start_curtailment_sessions(complexes.stream, target), target
    )
    monitors.start_curtailment_sessions(complexes.stream, target).awaitTermination()
    end = parse_timestamp(max(slots)) + timedelta(minutes=30)
    assert_rows_equal(
        target.read(), [("CONJSERRA", parse_timestamp(min(slots)), end, 2)]
    )


@pytest.mark.parametrize("job", ["daily", "pairs", "sessions"])
def test_single_row_batch_skips_unrelated_partitions_and_leaves_no_scratch_folders(
    spark, plants, complexes, registry, target, job
):
    start_query = {
        "daily": partial(readings.start_daily_generation, plants.stream, registry),
        "pairs": partial(
            readings.start_restricted_readings,
            plants.stream,
            complexes.stream,
            registry,
        ),
        "sessions": partial(monitors.start_curtailment_sessions, complexes.stream),
    }[job]
    days = ["2026-01-10", "2026-02-10", "2026-02-20"]
    plants.deliver(*(reading(1, day) for day in days))
    complexes.deliver(*map(restriction, days))
    start_query(target).awaitTermination()

    # Corrupt these files on purpose, so that reading or rewriting any of them fails the test.
    patterns = ["seen_*/reading_date=*-10", "table/ano_mes=2026-01", "table/batch_no=0"]
    unrelated_files = [
        p
        for pattern in patterns
        for p in Path(target.folder).glob(f"{pattern}/*.parquet")
    ]
    original_contents = {path: path.read_bytes() for path in unrelated_files}
    for path in unrelated_files:
        path.write_text("not Parquet")
    scratch_root = Path(spark.conf.get("spark.checkpoint.dir"))
    scratch_folders = set(scratch_root.iterdir())

    plants.deliver(reading(1, "2026-02-20 00:30"))
    complexes.deliver(restriction("2026-02-20 00:30"))
    start_query(target).awaitTermination()
    assert set(scratch_root.iterdir()) == scratch_folders
    assert len(unrelated_files) >= 3 and all(
        path.read_text() == "not Parquet" for path in unrelated_files
    )
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert target.read().count() == (4 if job == "pairs" else 3)


def test_older_reading_does_not_overwrite_newer_one(plants, registry, target):
    plants.deliver(
        reading(1, "2026-03-09", verified=None), reading(2, "2026-03-08"), reading(9)
    )
    simulate_crash_before_commit(
        monitors.start_plant_freshness(plants.stream, registry, target), target
    )
    plants.deliver(
        reading(1, "2026-01-01"),
        reading(2, "2026-03-08", verified=NAN),
        reading(3, flag=2.0),
        reading(9, "2027-01-01"),
    )
    monitors.start_plant_freshness(plants.stream, registry, target).awaitTermination()
    assert_rows_equal(
        target.read(),
        [
            (core(1), "007", parse_timestamp("2026-03-09"), None, 0, False),
            (core(2), "007", parse_timestamp("2026-03-08"), 9.0, 1440, False),
            (core(3), "ZEF", None, None, None, True),
        ],
    )


def test_each_file_is_ingested_once_using_its_own_header(tmp_path, target):
    folder = tmp_path / "raw" / COMPLEX_FEED.name
    folder.mkdir(parents=True)
    (folder / "a 1.csv").write_text(f"{LIMITED_GENERATION}\n1\n2\nunreadable\n")
    ingest = FileIngest(str(tmp_path / "raw"), target)
    simulate_crash_before_commit(ingest.start(max_files_per_batch=1), target)

    (folder / "b.csv").write_text(
        f"{RESTRICTION_DESCRIPTION};din_instante;{LIMITED_GENERATION}\nnew;2026-02-01;4\n"
    )
    (folder / "b.csv.tmp").write_text(f"{LIMITED_GENERATION}\n8\n")
    (folder / "c.csv").write_text(f"{LIMITED_GENERATION}\n")
    simulate_crash_before_commit(ingest.start(), target)
    ingest.start().awaitTermination()
    assert_rows_equal(
        ingest.summary(),
        [
            ("a 1.csv", "usinas", 2, 1, None, None, 3.0),
            (
                "b.csv",
                "usinas",
                1,
                0,
                parse_timestamp("2026-02-01"),
                parse_timestamp("2026-02-01"),
                4.0,
            ),
            ("c.csv", "usinas", 0, 0, None, None, 0.0),
        ],
    )
    stored_df = (
        ingest.rows(COMPLEX_FEED)
        .read()
        .select(LIMITED_GENERATION, RESTRICTION_DESCRIPTION)
    )
    assert_rows_equal(stored_df, [(1.0, None), (2.0, None), (4.0, "new")])


def test_hidden_file_raises_error_with_file_name(tmp_path, target):
    (tmp_path / COMPLEX_FEED.name).mkdir()
    (tmp_path / COMPLEX_FEED.name / "_b.csv").write_text(f"{LIMITED_GENERATION}\n1\n")
    with pytest.raises(InvalidInputError, match="_b.csv"):
        FileIngest(str(tmp_path), target).start()
