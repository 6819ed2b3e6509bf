"""What keeps the tasks and shuffles of the weather jobs small as tables grow. All readings are made up."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from unittest import mock

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import count_distinct, spark_partition_id

from driftwell.operators import placement
from driftwell.operators.skew import salted_join
from driftwell.plans import quality, weather
from driftwell.plans.models import (
    HOURLY_TABLE,
    LIVE_DAILY_TABLE,
    backfill,
    merge_hours,
    refresh_daily,
    with_merge_action,
)
from driftwell.plans.weather import RAW_TABLE, staged_hours, cast_raw_rows
from driftwell.queries import history, models, reports
from driftwell.session import (
    INITIAL_PARTITIONS_CONF,
    materialize,
    session_setting,
    ensure_min_shuffle_partitions,
)
from driftwell.sources.dataset import dataset_path, read_dataset
from driftwell.streaming import weather as streams
from driftwell.streaming.runner import Landing
from driftwell.tables import merge
from driftwell.tables.versions import BatchId
from tests.support import (
    assert_same_rows,
    column,
    create_df,
    get_physical_plan,
    create_raw_weather_df,
)

FILES, ROWS_PER_FILE = 32, 48
NUM_SPLITS = 4
ROWS_PER_SHARE = FILES * ROWS_PER_FILE // NUM_SPLITS


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory) -> str:
    """Eight fetches of one day for each of eight locations, in many files, and the log of their loads."""
    folder = str(tmp_path_factory.mktemp("lake"))
    raw = spark.range(0, FILES * ROWS_PER_FILE, 1, FILES).selectExpr(
        "format_string('2024-03-01T%02d:00', id % 24) AS event_time",
        *(
            f"double(id % 50) AS {name}"
            for name in ("temperature_2m", "wind_speed_10m", "precipitation")
        ),
        *(
            "id % 90 AS relative_humidity_2m",
            "id % 4 AS weather_code",
            "1000D AS surface_pressure",
        ),
        *("double(id div 24 % 8) AS latitude", "1D AS longitude", "'UTC' AS timezone"),
        "format_string('2024-03-01T%02d:30', id div 192) AS fetched_at",
        "id div 24 AS snapshot_id",
    )
    raw.write.parquet(dataset_path(folder, RAW_TABLE))
    committed = "1709251200000 + snapshot_id * 9000000 AS timestamp_ms"
    log = raw.selectExpr(
        "snapshot_id", f"'{RAW_TABLE}' AS full_name", committed
    ).distinct()
    log.write.parquet(dataset_path(folder, "table_snapshots"))
    return folder


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """The plans of the frames that the test writes."""
    plans, write = [], DataFrameWriter.parquet

    def recording(writer, *arguments, **options):
        plans.append(get_physical_plan(writer._df))
        write(writer, *arguments, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", recording)
    return plans


@pytest.fixture
def widest_stage(spark, lake, monkeypatch):
    """The most tasks in a stage of a query, if Spark would read all files in two and one file fills a task."""
    monkeypatch.setattr(placement, "ROWS_PER_SPLIT", ROWS_PER_FILE)
    monkeypatch.setattr(placement, "_SMALLEST_SPLIT_BYTES", 1)
    context = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def run(query) -> int:
        context.setLocalProperty("spark.jobGroup.id", query.__name__)
        with session_setting(spark, "spark.sql.files.minPartitionNum", "2"):
            assert query(spark, lake).collect()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.__name__))
        stages = (tracker.getStageInfo(stage) for job in jobs for stage in job.stageIds)
        return max(stage.numTasks for stage in stages if stage)

    yield run
    context.setLocalProperty("spark.jobGroup.id", None)


def assert_join_avoids_sort_and_shuffle(plan: str) -> None:
    """Revisions are reduced right after a join that neither sorts nor scatters them."""
    assert re.search(
        r"partial_max(?:(?!Exchange).)*ShuffledHashJoin \[_lane", plan, re.DOTALL
    )
    assert "hashpartitioning(_lane" not in plan


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lanes_keep_groups_together_and_split_a_hot_one(spark, monkeypatch, how):
    monkeypatch.setattr(placement, "ROWS_PER_TASK", 500)
    rows = spark.range(4000).selectExpr(
        "nullif(id div 10, 3) AS load", "id", "IF(id < 2000, id % 50, NULL) AS place"
    )
    loads = spark.range(300).selectExpr("nullif(id % 200 * 2, 8) AS load", "id AS note")
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        joined = salted_join(rows, loads, "load", "place", how)
        placed = materialize(joined.withColumn("task", spark_partition_id()))
    assert_same_rows(placed.drop("task"), rows.join(loads, "load", how))
    tasks = dict(placed.groupBy("place").agg(count_distinct("task")).collect())
    assert tasks.pop(None) > 2 and set(tasks.values()) == {1}


def test_a_refresh_joins_the_raw_rows_with_their_log_once(spark, lake, written_plans):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert (
            column(models.incremental_daily_refresh(spark, lake), "hourly_records")
            == [24] * 8
        )
    (plan,) = (plan for plan in written_plans if "table_snapshots" in plan)
    assert_join_avoids_sort_and_shuffle(plan)


def test_short_splits_change_neither_the_rows_nor_the_session(spark, lake):
    settings = spark.conf.getAll
    rows = placement.read_with_split_size(
        spark, 2000, lambda session: read_dataset(session, lake, RAW_TABLE)
    )
    assert rows.sparkSession is spark and spark.conf.getAll == settings
    assert rows.select(spark_partition_id()).distinct().count() == FILES
    assert_same_rows(rows, read_dataset(spark, lake, RAW_TABLE))


@pytest.mark.parametrize("broadcast_bytes", [0, placement.BROADCAST_BYTES])
def test_unseen_rows_are_shuffled_once(
    spark, warehouse, written_plans, monkeypatch, broadcast_bytes
):
    def append(*values: float | None) -> int:
        rows = create_raw_weather_df(
            spark,
            {"event_time": None, "latitude": None},
            *({"temperature_2m": one} for one in values),
        )
        return merge.append_new_rows(
            table, rows, "date(left(event_time, 10))", shared=["latitude", "fetched_at"]
        )

    monkeypatch.setattr(placement, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(placement, "ROWS_PER_TASK", 3)
    table = warehouse.table(RAW_TABLE)
    assert append(1.0, 1.0, None, float("nan")) == 4
    assert append(2.0, 2.0, 1.0, None, float("nan")) == 1
    assert table.read().count() == 5
    assert [plan.count("Exchange") for plan in written_plans if " _day#" in plan] == [
        1,
        1,
    ]


def test_a_merge_shuffles_the_days_it_rewrites_once_and_without_ids(
    spark, warehouse, lake, written_plans, monkeypatch
):
    monkeypatch.setattr(placement, "ROWS_PER_TASK", 100)
    raw = read_dataset(spark, lake, RAW_TABLE)
    for loads in ("snapshot_id < 30", "snapshot_id >= 30"):
        merge_hours(warehouse, staged_hours(raw.filter(loads)))
        assert written_plans[-1].count("Exchange") == 1
        assert "event_id" not in written_plans[-1].partition("Exchange")[2]
    assert_same_rows(warehouse.table(HOURLY_TABLE).read(), staged_hours(raw))


def test_a_day_that_the_first_rows_tried_leave_alone_is_compared_in_full(
    spark, warehouse, monkeypatch
):
    def hours(temperature) -> DataFrame:
        slots = ((day, hour) for day in (1, 2, 3) for hour in range(24))
        rows = (
            {
                "event_time": f"2024-03-0{d}T{h:02}:00",
                "temperature_2m": temperature(d, h),
            }
            for d, h in slots
        )
        return staged_hours(create_raw_weather_df(spark, *rows))

    monkeypatch.setattr(merge, "PROBE_ROWS", 12)
    merge_hours(warehouse, hours(lambda day, hour: 0.0), BatchId("stream", 0))
    revised = hours(lambda day, hour: float(day == 1 or (day, hour) == (2, 7)))
    for _ in range(2):
        assert sorted(merge_hours(warehouse, revised, BatchId("stream", 1))) == [
            "2024-03-01",
            "2024-03-02",
        ]
    assert_same_rows(warehouse.table(HOURLY_TABLE).read(), revised)


@pytest.mark.parametrize(
    ("follow", "job"),
    [
        (streams.follow_latest_hours, "staged_hours"),
        (streams.follow_daily_figures, "staged_hours"),
        (streams.follow_alerts, "update_alerts"),
    ],
)
def test_a_large_batch_is_read_in_short_splits(
    spark, warehouse, lake, tmp_path, monkeypatch, follow, job
):
    def counting(*arguments):
        (raw,) = (argument for argument in arguments if isinstance(argument, DataFrame))
        tasks.append(raw.select(spark_partition_id()).distinct().count())
        return work(*arguments)

    tasks, work = [], getattr(streams, job)
    monkeypatch.setattr(streams, "SPLIT_BYTES", 2000)
    monkeypatch.setattr(streams, job, counting)
    follow(
        warehouse,
        Landing(dataset_path(lake, RAW_TABLE), str(tmp_path / "checkpoint"), None),
    ).awaitTermination()
    assert tasks == [FILES]


def test_the_hours_of_a_day_and_location_are_stored_side_by_side(
    spark, warehouse, lake
):
    refresh_daily(warehouse, staged_hours(read_dataset(spark, lake, RAW_TABLE)))
    stored = (
        warehouse.table(HOURLY_TABLE).read().select("latitude", "event_ts").collect()
    )
    assert stored == sorted(stored)
    assert (
        column(warehouse.table(LIVE_DAILY_TABLE).read(), "event_date")
        == [date(2024, 3, 1)] * 8
    )


def test_the_rows_of_a_backfill_are_labelled_in_one_shuffle_without_ids(
    spark, warehouse
):
    merge_hours(
        warehouse,
        staged_hours(
            create_raw_weather_df(spark, {}, {"latitude": None}, {"event_time": "soon"})
        ),
    )
    before = warehouse.table(HOURLY_TABLE).read()
    backfill(
        warehouse,
        create_raw_weather_df(spark, {"fetched_at": "2024-03-02"}, {"latitude": 1.0}),
    )
    labelled = with_merge_action(warehouse.table(HOURLY_TABLE).read(), before)
    assert not re.search(
        "Exchange|event_id", get_physical_plan(labelled).partition("Exchange")[2]
    )
    assert column(labelled, "merge_action") == [
        "inserted",
        "unchanged",
        "unchanged",
        "updated",
    ]


@pytest.mark.parametrize(
    "query",
    [
        history.daily_restatements,
        history.hourly_changes_between,
        history.read_as_of_snapshot,
    ],
)
def test_a_long_log_does_not_scatter_revisions(spark, lake, monkeypatch, query):
    monkeypatch.setattr(placement, "ROWS_PER_TASK", 400)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert_join_avoids_sort_and_shuffle(get_physical_plan(query(spark, lake)))


def test_quarantine_keeps_both_folders_open_instead_of_sorting(
    spark, warehouse, monkeypatch
):
    def recording(*arguments):
        writers.append(int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")))
        return write(*arguments)

    writers = []
    write = quality.write_counted
    settings = spark.conf.getAll
    monkeypatch.setattr(quality, "write_counted", recording)
    quarantined = quality.quarantine_invalid_rows(
        warehouse,
        create_raw_weather_df(spark, {}, {"event_time": "soon"}, {}).coalesce(1),
    )
    assert column(quarantined, "reason") == ["bad_time"]
    assert warehouse.table(quality.CLEAN_TABLE).read().count() == 2
    assert writers == [3] and spark.conf.getAll == settings


@pytest.mark.parametrize(
    "query",
    [
        models.retract_bad_loads,
        reports.approx_metric_quantiles,
        models.build_and_check,
        models.check_value_ranges,
        reports.cluster_location_climates,
        reports.daily_extremes,
        reports.dashboard_kpis,
        reports.fill_missing_hours,
        reports.grid_cell_daily,
    ],
)
def test_no_task_sorts_more_raw_rows_than_its_share(widest_stage, query):
    assert widest_stage(query) >= FILES


@pytest.fixture(scope="module")
def compacted_lake(spark, lake, tmp_path_factory) -> str:
    """The raw rows of `lake` in a single row group."""
    folder = str(tmp_path_factory.mktemp("compacted"))
    read_dataset(spark, lake, RAW_TABLE).coalesce(1).write.parquet(
        dataset_path(folder, RAW_TABLE)
    )
    return folder


@contextmanager
def taken_as_large(spark) -> Iterator[None]:
    """Let ROWS_PER_SHARE rows fill a task, in a session whose shuffles have two partitions."""
    sizes = mock.patch.multiple(
        placement, ROWS_PER_SPLIT=ROWS_PER_SHARE, BROADCAST_BYTES=0
    )
    with sizes, session_setting(spark, INITIAL_PARTITIONS_CONF, "2"):
        yield


def test_a_long_row_group_is_divided_without_a_shuffle(spark, compacted_lake):
    raw = read_dataset(spark, compacted_lake, RAW_TABLE)
    with taken_as_large(spark):
        typed = cast_raw_rows(raw)
        assert cast_raw_rows(raw.filter("latitude > 90")).count() == 0
    assert (
        max(column(typed.groupBy(spark_partition_id()).count(), "count"))
        <= 1.5 * ROWS_PER_SHARE
    )
    assert "Exchange" not in get_physical_plan(typed)
    assert_same_rows(typed, cast_raw_rows(raw))


@pytest.mark.parametrize("absent", [(), ("latitude", "longitude")])
def test_dividing_a_row_group_keeps_odd_and_repeated_rows(spark, absent):
    odd = [
        {"event_time": "soon"},
        *({"latitude": value} for value in (None, float("nan"), -0.0, 0.0)),
    ]
    raw = materialize(
        create_raw_weather_df(spark, *odd * ROWS_PER_SHARE).drop(*absent).coalesce(1)
    )
    with taken_as_large(spark):
        typed = cast_raw_rows(raw)
    assert get_physical_plan(typed).count("FileScan") == len(odd)
    assert_same_rows(typed, cast_raw_rows(raw))


def test_short_splits_are_read_once_and_their_shuffle_widens_with_the_table(
    spark, lake
):
    raw = placement.read_with_split_size(
        spark, 2000, lambda session: read_dataset(session, lake, RAW_TABLE)
    )
    with taken_as_large(spark):
        plan = get_physical_plan(staged_hours(raw))
        ensure_min_shuffle_partitions(spark, NUM_SPLITS - 1)
        assert spark.conf.get(INITIAL_PARTITIONS_CONF) == str(NUM_SPLITS)
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert re.search(rf"Exchange hashpartitioning\(.*, {NUM_SPLITS}\)", plan)


@pytest.mark.parametrize(
    "query",
    [
        reports.approx_metric_quantiles,
        models.build_and_check,
        models.check_value_ranges,
        reports.cluster_location_climates,
        reports.daily_extremes,
        reports.dashboard_kpis,
        reports.fill_missing_hours,
        reports.grid_cell_daily,
    ],
)
def test_both_sorts_of_a_long_row_group_are_shared_out(
    spark, compacted_lake, written_plans, query
):
    with taken_as_large(spark):
        result = materialize(query(spark, compacted_lake))
    assert written_plans[0].count("FileScan") == NUM_SPLITS
    assert re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", written_plans[0])[
        -1
    ] == str(NUM_SPLITS)
    assert_same_rows(result, query(spark, compacted_lake))


@pytest.fixture(scope="module")
def repeating_lake(spark, lake, tmp_path_factory) -> str:
    """The raw rows of `lake` in a single row group, with one of them delivered again and again."""
    folder = str(tmp_path_factory.mktemp("repeating"))
    raw = read_dataset(spark, lake, RAW_TABLE)
    repeats = raw.limit(1).crossJoin(spark.range(8 * ROWS_PER_SHARE)).drop("id")
    raw.union(repeats).coalesce(1).write.parquet(dataset_path(folder, RAW_TABLE))
    return folder


def get_max_partition_rows(rows: DataFrame) -> int:
    return max(column(rows.groupBy(spark_partition_id()).count(), "count"))


@pytest.mark.parametrize("key", ["id", "0", "IF(id % 2 = 0, NULL, id)"])
def test_a_split_of_any_length_is_divided_in_few_readings_whatever_its_keys(spark, key):
    stored = materialize(
        spark.range(0, 20 * ROWS_PER_SHARE, 1, 1).selectExpr(
            "id % 7 AS value", f"{key} AS key"
        )
    )
    with taken_as_large(spark):
        divided = placement.rebalance_for_sort(stored, ["key"])
    assert get_max_partition_rows(divided) <= 1.5 * ROWS_PER_SHARE
    assert get_physical_plan(divided).count("FileScan") == 8
    assert_same_rows(divided, stored)
    assert_same_rows(divided.filter("value > 3"), stored.filter("value > 3"))


def test_a_small_file_of_repeats_gets_tasks_by_its_rows(spark, tmp_path):
    spark.range(0, 80_000, 1, 1).write.parquet(str(tmp_path), "append")
    spark.range(0, 800_000, 1, 1).selectExpr("0L AS id").write.parquet(
        str(tmp_path), "append"
    )
    with taken_as_large(spark), mock.patch.object(placement, "ROWS_PER_SPLIT", 40_000):
        divided = placement.rebalance_for_sort(
            spark.read.parquet(str(tmp_path)), ["id"]
        )
    assert get_max_partition_rows(divided) <= 1.5 * 40_000
    assert divided.count() == 880_000


@pytest.mark.parametrize(
    "query",
    [
        reports.approx_metric_quantiles,
        models.build_and_check,
        models.check_value_ranges,
        reports.cluster_location_climates,
        reports.daily_extremes,
        reports.fill_missing_hours,
        reports.grid_cell_daily,
    ],
)
def test_the_repeats_of_one_row_are_sorted_by_many_tasks(
    spark, compacted_lake, repeating_lake, query
):
    with taken_as_large(spark), mock.patch.object(
        weather, "keep_latest", wraps=weather.keep_latest
    ) as sorting:
        result = materialize(query(spark, repeating_lake))
    assert get_max_partition_rows(sorting.call_args.args[0]) <= 1.5 * ROWS_PER_SHARE
    assert_same_rows(result, query(spark, compacted_lake))
