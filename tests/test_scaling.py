"""Test the physical plan properties that the jobs need to scale on a large cluster."""

import datetime
import json
import re
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.incremental import span_store
from airtally.incremental.change_log import ChangeLog
from airtally.metrics import daily, switching
from airtally.metrics.minute_table import (
    MINUTE_KEY,
    MINUTE_TABLE,
    build_date_partitioned_minute_table,
    build_full_segments,
)
from airtally.operators.events import STATE_COLUMNS
from airtally.operators.programs import with_program
from airtally.operators.spans import (
    build_balanced_spans,
    split_spans_by_day,
    build_event_spans,
)
from airtally.plans.backfill import run_rolling_week_backfill
from airtally.plans.batch import publish_daily_metrics, run_audience_batch_job
from airtally.plans.deliveries import (
    run_merge_daily_delivery,
    run_restate_daily_metrics,
)
from airtally.plans.warehouse_chain import run_warehouse_script_chain
from airtally.plans.warehouse_load import (
    WarehouseLoad,
    compute_device_day_coverage,
    run_daily_warehouse_load,
)
from airtally.session import read_with_partition_size, with_settings
from airtally.sinks.published import DAILY_TABLES
from airtally.sources.tables import read_events, read_programs
from airtally.workspace import (
    SHARED_FOLDER_SETTING,
    cached,
    materialize,
    get_shared_folder,
)
from tests.odd_data import generate_edge_case_events
from tests.support import (
    PROGRAM_SCHEMA,
    get_part_file_mtimes,
    run_sql_definition,
    event,
    frame,
    get_physical_plan,
    collect_rows,
    write_tables,
    read_part_file_lines,
)

ROW_COUNT = 180_000
THREE_DAY_EVENTS = [
    event("A", "2024-03-01 10:00:00", "One"),
    event("A", "2024-03-03 10:00:00", "Two"),
]


@pytest.fixture
def session(spark):
    """Return a session with partition coalescing and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


@pytest.fixture
def lopsided(session) -> DataFrame:
    """Return a week of skewed events, a third of which share one MAC address and program ID."""
    row_id = F.col("id")
    timestamp = F.timestamp_seconds(row_id * 3)
    key = F.when(row_id % 3 == 0, "hot").otherwise((row_id % 3001).cast("string"))
    return session.range(ROW_COUNT, numPartitions=16).select(
        key.alias("mac"),
        F.date_format(timestamp, "yyyy-MM-dd").alias("eventdate"),
        F.date_format(timestamp, "HH:mm:ss").alias("eventtime"),
        (row_id % 7).cast("string").alias("chname"),
        key.alias("program_id"),
        *(F.lit("x").alias(name) for name in ("geo_location", "code", "sat", "ts")),
        F.xxhash64(row_id).cast("string").alias("indextime"),
    )


def largest_task(rows: DataFrame) -> int:
    return max(
        rows.rdd.mapPartitions(lambda partition: [sum(1 for _ in partition)]).collect()
    )


def test_event_spans_deduplicate_hot_key_before_partitioning_by_device(lopsided):
    assert largest_task(build_event_spans(lopsided, "channel")) < ROW_COUNT / 10


def test_balanced_spans_scale_partitions_with_input_and_deduplicate_hot_key(lopsided):
    lopsided.sparkSession.conf.set("spark.sql.shuffle.partitions", "2")
    cores = lopsided.sparkSession.sparkContext.defaultParallelism
    spans_df = build_balanced_spans(
        lopsided, ROW_COUNT // max(30, 2 * cores), "channel"
    )
    assert re.search(
        r"hashpartitioning.*minute.*\n.*WindowGroupLimit .* Partial",
        get_physical_plan(spans_df),
    )
    assert largest_task(spans_df) < ROW_COUNT / 10


def test_balanced_spans_shuffle_unskewed_keys_once(spark):
    assert (
        get_physical_plan(
            build_balanced_spans(frame(spark, THREE_DAY_EVENTS), 100, "channel")
        ).count("Exchange")
        == 1
    )


@pytest.mark.parametrize("state", [("channel",), STATE_COLUMNS])
def test_balanced_spans_match_event_spans_regardless_of_hot_key_threshold(spark, state):
    rows = generate_edge_case_events(seed=7) + THREE_DAY_EVENTS
    events_df = frame(spark, rows)
    expected = collect_rows(build_event_spans(events_df, *state))
    for events_per_task in (len(rows) // 10, len(rows) * 4):
        assert (
            collect_rows(build_balanced_spans(events_df, events_per_task, *state))
            == expected
        )


def capture_executed_plans(spark, job) -> list[str]:
    """Run ``job`` in a new session and return the physical plans of the queries it executes."""
    job_session = spark.newSession()
    job_session.conf.set("spark.sql.maxConcurrentOutputFileWriters", "0")
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_executions() -> dict:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        recent = status_store.executionsList().takeRight(100)
        return {
            execution.executionId(): execution
            for execution in map(recent.apply, range(recent.size()))
        }

    last_id = max(get_executions(), default=-1)
    job(job_session)
    return [
        execution.physicalPlanDescription()
        for execution_id, execution in get_executions().items()
        if execution_id > last_id
    ]


def extract_final_plan(plan: str) -> str:
    """Return the executed operator tree, without the initial AQE plan or operator details."""
    return re.split("== Initial Plan ==|\n\n", plan)[0]


def detect_sorts_in_minute_writes(spark, job) -> list[bool]:
    """Return, for each minute table write in ``job``, whether it sorts minute-level rows."""
    plans = capture_executed_plans(spark, job)
    write_plans = [
        plan
        for plan in plans
        if re.search(r"Arguments: \S+/minute_level_viewership,", plan)
    ]
    return ["Sort" in re.split("Generate|Scan", plan)[0] for plan in write_plans]


def test_warehouse_chain_does_not_sort_minute_rows(spark, tmp_path):
    data_dir = write_tables(tmp_path, raw_viewership_data=THREE_DAY_EVENTS)
    sort_flags = detect_sorts_in_minute_writes(
        spark, lambda job_session: run_warehouse_script_chain(job_session, data_dir)
    )
    assert sort_flags == [False]


def test_date_partitioned_minute_table_computes_each_segment_once(spark):
    segments_df = build_full_segments(frame(spark, THREE_DAY_EVENTS))
    eval_count = spark.sparkContext.accumulator(0)
    instrumented_rdd = segments_df.rdd.map(lambda row: eval_count.add(1) or row)
    programs_df = frame(spark, [], PROGRAM_SCHEMA)
    minutes_df = build_date_partitioned_minute_table(
        spark.createDataFrame(instrumented_rdd, segments_df.schema), programs_df
    )
    assert len(collect_rows(minutes_df)) == 2 * 1440 + 1
    assert eval_count.value == segments_df.count()


def test_minute_rows_of_a_large_day_are_distributed_across_tasks(spark, monkeypatch):
    small_partition_conf = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}
    monkeypatch.setattr(
        "airtally.metrics.minute_table._SEGMENT_TASKS", small_partition_conf
    )
    events = [event(f"box {i}", "2024-03-01 10:00:00", "One") for i in range(2_000)]
    segments_df = build_full_segments(frame(spark, events)).repartition(10, "mac")
    assert (
        largest_task(
            build_date_partitioned_minute_table(
                segments_df, frame(spark, [], PROGRAM_SCHEMA)
            )
        )
        < 500
    )


def test_warehouse_chain_writes_edge_case_and_duplicate_rows_in_key_order(
    spark, odd_dir, tmp_path
):
    ranked_df = run_warehouse_script_chain(spark, odd_dir, str(tmp_path))
    assert collect_rows(ranked_df) == run_sql_definition(
        odd_dir, "warehouse_script_chain"
    )
    parts = get_part_file_mtimes(tmp_path / MINUTE_TABLE)
    key_tables = [pq.read_table(part, columns=list(MINUTE_KEY)) for part in parts]
    sort_order = [(name, "ascending") for name in MINUTE_KEY]
    assert any(keys["MAC_ID"].null_count for keys in key_tables)
    assert all(
        keys == keys.sort_by(sort_order, null_placement="at_start")
        for keys in key_tables
    )


def test_warehouse_export_and_load_do_not_sort_minute_rows(spark, tmp_path):
    files = [
        ("a.json", datetime.date(2024, 3, 3), json.dumps({"events": THREE_DAY_EVENTS}))
    ]
    data_dir = write_tables(tmp_path, event_files=files)
    sort_flags = detect_sorts_in_minute_writes(
        spark, lambda job_session: run_daily_warehouse_load(job_session, data_dir)
    )
    assert sort_flags == [False, False]


@pytest.fixture(scope="module")
def late_load(spark, tmp_path_factory) -> SimpleNamespace:
    """Run two daily loads; the second has events of varying lateness, duplicates and edge cases."""
    macs = ("A", "B", "", None)
    base_dir = tmp_path_factory.mktemp("late")
    initial_events = [
        event(mac, f"2024-03-0{day} 10:00:00", "One")
        for mac in macs
        for day in (1, 3, 4, 5)
    ]
    late_events = [
        event(mac, f"2024-03-0{day} 11:00:00", "Two")
        for mac, day in zip(macs, (6, 4, 3, 1))
    ]
    edge_cases = [
        event("A", "no time"),
        event("new", "2024-03-06 10:00:00"),
        initial_events[0],
        {},
    ]
    files = [
        ("a.json", datetime.date(2024, 3, 5), json.dumps({"k": initial_events})),
        (
            "b.json",
            datetime.date(2024, 3, 6),
            json.dumps({"k": late_events + late_events + edge_cases}),
        ),
    ]
    data_dir = write_tables(base_dir / "in", event_files=files)
    output_dir = str(base_dir / "out")
    plans = capture_executed_plans(
        spark,
        lambda job_session: run_daily_warehouse_load(job_session, data_dir, output_dir),
    )
    return SimpleNamespace(data_dir=data_dir, output=output_dir, plans=plans)


def test_daily_load_merges_late_duplicate_and_edge_case_events(spark, late_load):
    coverage_df = compute_device_day_coverage(
        WarehouseLoad(spark, late_load.output).table.read()
    )
    assert collect_rows(coverage_df) == run_sql_definition(
        late_load.data_dir, "daily_warehouse_load"
    )


def test_daily_load_counts_stored_spans_once_and_pushes_down_other_counts(late_load):
    count_plans = [plan for plan in late_load.plans if "Output [1]: [count#" in plan]
    export_plans = [plan for plan in count_plans if "bucket#" in plan]
    assert ["PushedAggregation: [COUNT(*)]" in plan for plan in export_plans] == [
        True,
        True,
    ]
    assert [
        "/state/spans/" in plan for plan in count_plans if plan not in export_plans
    ] == [True, True]


def test_stored_spans_of_all_ages_are_merged_with_new_events_in_one_join(late_load):
    (merge_plan,) = (
        plan
        for plan in late_load.plans
        if re.search(r"/spans/versions=1_1, false", plan)
    )
    assert extract_final_plan(merge_plan).count("Scan parquet") > 2
    assert extract_final_plan(merge_plan).count("Join") == 1


@pytest.fixture(scope="module")
def backfill(spark, tmp_path_factory) -> SimpleNamespace:
    """Backfill two overlapping weeks and a third with no JSON keys, using synthetic bad input."""
    base_dir = tmp_path_factory.mktemp("backfill")
    edge_cases = [
        event(None, "2024-03-02 10:00:00", ""),
        event("B", "2024-03-02 10:00:00", "Two"),
    ] * 2
    bodies = [
        (1, json.dumps({"k": THREE_DAY_EVENTS, "note": 1})),
        (1, '{"cut": ['),
        (2, json.dumps({"k": [*edge_cases, {}, 7]})),
        (9, ""),
    ]
    files = [
        (f"{i}.json", datetime.date(2024, 3, day), body)
        for i, (day, body) in enumerate(bodies)
    ]
    data_dir = write_tables(base_dir / "in", event_files=files)
    output_dir = base_dir / "out"
    rows = []

    def run_backfill(job_session) -> None:
        rows.extend(
            collect_rows(
                run_rolling_week_backfill(job_session, data_dir, str(output_dir))
            )
        )

    plans = capture_executed_plans(spark, run_backfill)
    return SimpleNamespace(files=files, output=output_dir, plans=plans, rows=rows)


def test_backfill_scans_and_aggregates_event_files_once(backfill):
    assert sum("/event_files.parquet" in plan for plan in backfill.plans) == 1
    assert sum("sum(key_count" in plan for plan in backfill.plans) == 1


def test_backfill_matches_separate_runs_for_edge_case_and_duplicate_events(
    backfill, tmp_path
):
    expected = []
    for week_files in (backfill.files[:2], backfill.files[:3]):
        rows = run_sql_definition(
            write_tables(tmp_path, event_files=week_files), "audience_batch_job"
        )
        expected += [(week_files[-1][1], *row[:3], *row[4:6]) for row in rows]
    assert backfill.rows == expected


def test_each_backfill_run_prunes_partitions_and_reports_only_its_own_files(backfill):
    raw_write_plans = [
        plan for plan in backfill.plans if re.search(r"Arguments: \S+/raw_data,", plan)
    ]
    pruned = [
        bool(re.search(r"PartitionFilters: .*file_date", plan))
        for plan in raw_write_plans
    ]
    assert pruned == [True, True]

    def read_skipped_file_names(run_dir: Path) -> list[str]:
        parts = read_part_file_lines(run_dir / "skipped_input")
        return sorted(line.split("\t")[0] for part in parts for line in part[1:])

    assert {
        run_dir.name: read_skipped_file_names(run_dir)
        for run_dir in backfill.output.iterdir()
    } == {
        "run_2024-03-01": ["0.json", "1.json"],
        "run_2024-03-02": ["0.json", "1.json", "2.json"],
    }


def test_daily_tables_are_shuffled_only_when_large(
    spark, odd_dir, tmp_path, monkeypatch
):
    def detect_shuffles_in_writes(output_dir: Path) -> list[bool]:
        def publish(job_session) -> None:
            spans_df = build_event_spans(
                read_events(job_session, odd_dir), "channel", "code"
            )
            publish_daily_metrics(split_spans_by_day(spans_df), str(output_dir))

        write_plans = [
            plan
            for plan in capture_executed_plans(spark, publish)
            if str(output_dir) in plan
        ]
        return ["Exchange" in plan for plan in write_plans]

    def read_data_lines(table_dir: Path) -> list[str]:
        return [line for part in read_part_file_lines(table_dir) for line in part[1:]]

    small_dir = tmp_path / "small"
    large_dir = tmp_path / "large"
    assert detect_shuffles_in_writes(small_dir) == [False] * 4
    monkeypatch.setattr("airtally.plans.batch._CHANNEL_DAYS_PER_TASK", 1)
    assert detect_shuffles_in_writes(large_dir) == [True] * 4
    for table in DAILY_TABLES:
        assert read_data_lines(small_dir / table.name) == read_data_lines(
            large_dir / table.name
        )
        assert collect_rows(table.read(spark, str(small_dir))) == run_sql_definition(
            odd_dir, table.name
        )


@pytest.fixture
def large_delivery(session, tmp_path, monkeypatch) -> str:
    """Set up about 20 devices per core, each with one late event, and one shuffle partition."""
    monkeypatch.setattr(span_store, "ROWS_PER_TASK", 20, raising=False)
    session.conf.set("spark.sql.shuffle.partitions", "1")
    macs = [
        f"box {i}" for i in range(20 * session.sparkContext.defaultParallelism + 20)
    ]
    initial_events = [
        event(mac, f"2024-03-01 {hour}:00:00", "One")
        for mac in macs
        for hour in (10, 12)
    ]
    late_events = [event(mac, "2024-03-01 11:00:00", "Two") for mac in macs]
    return write_tables(
        tmp_path / "in", raw_viewership_data=initial_events, next_delivery=late_events
    )


def get_max_rows_written_per_task(table_dir: Path) -> int:
    rows_per_task = Counter()
    for part in get_part_file_mtimes(table_dir):
        rows_per_task[part.name] += pq.read_metadata(part).num_rows
    return max(rows_per_task.values())


def test_merge_parallelism_scales_with_delivery_size(session, large_delivery, tmp_path):
    merged_df = run_merge_daily_delivery(session, large_delivery, str(tmp_path))
    assert collect_rows(merged_df) == run_sql_definition(
        large_delivery, "merge_daily_delivery"
    )
    assert get_max_rows_written_per_task(tmp_path / "spans") < 60


def test_restatement_parallelism_scales_with_delivery_size(
    session, large_delivery, tmp_path
):
    restated_df = run_restate_daily_metrics(session, large_delivery, str(tmp_path))
    assert collect_rows(restated_df) == run_sql_definition(
        large_delivery, "restate_daily_metrics"
    )
    assert get_max_rows_written_per_task(tmp_path / "metric_spans") < 60


def test_restatement_read_parallelism_scales_with_history_size(
    spark, tmp_path, monkeypatch
):
    macs = [f"box {i}" for i in range(20 * spark.sparkContext.defaultParallelism)]
    hours = range(10, 15)
    initial_events = [
        event(mac, f"2024-03-01 {hour}:00:00", "One") for mac in macs for hour in hours
    ]
    late_events = [event(mac, "2024-03-01 10:30:00", "Two") for mac in macs]
    data_dir = write_tables(
        tmp_path / "in", raw_viewership_data=initial_events, next_delivery=late_events
    )
    original_history_near = ChangeLog.history_near
    scans = []

    def spy_history_near(*args) -> DataFrame:
        scans.append(original_history_near(*args))
        return scans[-1]

    monkeypatch.setattr(ChangeLog, "history_near", spy_history_near)
    monkeypatch.setattr(span_store, "ROWS_PER_TASK", 20)
    restated_df = run_restate_daily_metrics(spark, data_dir, str(tmp_path))
    assert collect_rows(restated_df) == run_sql_definition(
        data_dir, "restate_daily_metrics"
    )
    assert sum(scan.count() for scan in scans) == len(initial_events)
    assert max(map(largest_task, scans)) < 60


def test_with_settings_preserves_session_config_and_cache(session):
    with cached(session.range(3)) as rows:
        configured_df = with_settings(rows, {"spark.sql.shuffle.partitions": "5"})
        assert (
            configured_df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
            == "-1"
        )
        assert [
            df.repartition("id").rdd.getNumPartitions() for df in (rows, configured_df)
        ] == [32, 5]
        assert rows.storageLevel.useMemory


def test_read_parallelism_scales_with_row_count(spark, tmp_path):
    num_files = 4 * spark.sparkContext.defaultParallelism
    path = str(tmp_path / "table")
    spark.range(10 * num_files, numPartitions=num_files).write.parquet(path)
    df = read_with_partition_size(spark, lambda session: session.read.parquet(path), 10)
    assert (df.sparkSession, df.count()) == (spark, 10 * num_files)
    assert largest_task(df) <= 20 < largest_task(spark.read.parquet(path))


def test_channel_switches_for_hot_key_are_distributed_across_tasks(lopsided):
    assert largest_task(switching.detect_channel_switches(lopsided)) < ROW_COUNT / 10


def test_program_join_splits_hot_key_when_mapping_is_too_large_to_broadcast(
    session, lopsided, odd_dir
):
    assert (
        largest_task(with_program(lopsided, read_programs(session, odd_dir)))
        < ROW_COUNT / 10
    )


def test_small_program_mapping_is_broadcast(spark, sample_dir):
    joined_df = with_program(
        read_events(spark, sample_dir), read_programs(spark, sample_dir)
    )
    assert "BroadcastHashJoin" in get_physical_plan(joined_df)


def test_reach_scans_five_columns_once_and_counts_viewers_without_an_extra_shuffle(
    spark, sample_dir
):
    plan = get_physical_plan(daily.run_warehouse_reach_and_trp(spark, sample_dir))

    def extract_columns(pattern: str) -> list[str]:
        return [
            " ".join(re.findall(r"\b([a-z]+)#", match))
            for match in re.findall(pattern, plan)
        ]

    assert extract_columns(r"FileScan parquet \[(.*?)\]") == [
        "mac eventdate eventtime chname indextime"
    ]
    shuffle_keys = extract_columns(r"Exchange hashpartitioning\((.*?)\)")
    assert shuffle_keys[::-1] == ["mac minute", "mac", "channel day", "date"]
    assert re.search(r"hashpartitioning.*minute.*\n.*WindowGroupLimit .* Partial", plan)


def test_materialize_checkpoints_to_configured_shared_folder(spark):
    def list_checkpoint_files() -> set[Path]:
        return set(Path(spark.conf.get(SHARED_FOLDER_SETTING)).glob("*/rdd-*/part-*"))

    files_before = list_checkpoint_files()
    materialized_df = materialize(spark.range(10))
    assert list_checkpoint_files() - files_before and materialized_df.count() == 10


def test_jobs_do_not_modify_session_config(spark, odd_dir):
    job_session = spark.newSession()
    for key in job_session.conf.getAll:
        if key.startswith("spark.sql.") and job_session.conf.isModifiable(key):
            job_session.conf.unset(key)
    job_session.conf.set("spark.sql.shuffle.partitions", "2")
    conf_before = job_session.conf.getAll
    run_audience_batch_job(job_session, odd_dir).collect()
    run_warehouse_script_chain(job_session, odd_dir).collect()
    assert job_session.conf.getAll == conf_before


def test_shared_folder_setting_is_required_on_a_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=fake_context, conf={}))
