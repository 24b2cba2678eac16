"""Apply a daily delivery, including late-arriving and resent events, to the stored tables.

Deliveries are numbered from 1; the initial load is version 0. A delivery is identified by its
content: a new one gets the next number, while one that is resent, or rerun after an interruption,
keeps its number and reports the same changes.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.clock import epoch_minute_to_timestamp
from airtally.incremental.daily_totals import DailyTotalsStore
from airtally.incremental.delivery_register import DeliveryRegistry
from airtally.incremental.span_store import ROWS_PER_TASK, SpanStore
from airtally.operators.events import filter_timed_events
from airtally.operators.joins import null_safe_join
from airtally.session import read_with_partition_size
from airtally.sources.tables import read_delivery, read_events
from airtally.workspace import resolve_output_folder

SPAN_STATE_COLUMNS = ("channel", "program_id", "code")


def read_spans_with_changes(store: SpanStore, version: int) -> DataFrame:
    """Return the spans as of ``version``, each labelled inserted, updated or unchanged by it."""
    join_keys = ["mac", "minute"]
    span_values = F.struct("end_minute", *SPAN_STATE_COLUMNS)
    changes = store.log.changes(version)
    removed = changes.filter(F.col("sign") < 0).select(
        *join_keys, span_values.alias("before")
    )
    added = null_safe_join(
        changes.filter(F.col("sign") > 0), removed, join_keys, "left"
    )
    unchanged = null_safe_join(store.read(version - 1), removed, join_keys, "left_anti")
    change_type = F.when(F.col("before").isNull(), "inserted").when(
        span_values != F.col("before"), "updated"
    )
    return added.unionByName(
        unchanged.withColumn("before", span_values), allowMissingColumns=True
    ).select(
        "mac",
        epoch_minute_to_timestamp("minute").alias("span_start"),
        epoch_minute_to_timestamp("end_minute").alias("span_end"),
        *SPAN_STATE_COLUMNS,
        change_type.otherwise("unchanged").alias("change"),
    )


def compare_daily_metrics(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare hours and TRP between two snapshots of the daily metrics and flag restated rows."""
    join_keys = ["channel", "date"]
    before_columns = ("hours_before", "trp_before")
    after_columns = ("hours_after", "trp_after")
    columns = [*join_keys, "total_viewership_hours", "trp"]
    is_restated = ~F.array(*before_columns).eqNullSafe(F.array(*after_columns))
    return (
        before.select(columns)
        .toDF(*join_keys, *before_columns)
        .join(after.select(columns).toDF(*join_keys, *after_columns), join_keys, "full")
        .select(*join_keys, "hours_before", "hours_after", "trp_before", "trp_after")
        .withColumn("restated", is_restated)
    )


def _apply_delivery(
    spark: SparkSession,
    data_dir: str,
    registry: DeliveryRegistry,
    delivery_number: int | None,
    merge: Callable[[int, DataFrame], None],
) -> int:
    """Merge the delivery and return its number. The initial load is merged before delivery 1."""
    delivery = read_with_partition_size(
        spark, lambda session: read_delivery(session, data_dir), ROWS_PER_TASK
    )
    with registry.applying(delivery, delivery_number) as version:
        if version == 1:
            initial_events = read_with_partition_size(
                spark, lambda session: read_events(session, data_dir), ROWS_PER_TASK
            )
            merge(0, filter_timed_events(initial_events))
        merge(version, filter_timed_events(delivery))
    return version


def run_merge_daily_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery_number: int | None = None,
) -> DataFrame:
    """Merge the next delivery into the span table and return the spans with their change type."""
    output_path = resolve_output_folder(spark, output_dir)
    store = SpanStore(spark, f"{output_path}/spans", *SPAN_STATE_COLUMNS)
    registry = DeliveryRegistry(spark, f"{output_path}/span_deliveries")
    version = _apply_delivery(spark, data_dir, registry, delivery_number, store.merge)
    return read_spans_with_changes(store, version)


def run_restate_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery_number: int | None = None,
) -> DataFrame:
    """Restate the stored daily metrics with the next delivery and return the old and new values."""
    output_path = resolve_output_folder(spark, output_dir)
    store = DailyTotalsStore(spark, output_path)
    registry = DeliveryRegistry(spark, f"{output_path}/metric_deliveries")
    version = _apply_delivery(spark, data_dir, registry, delivery_number, store.apply)
    after = (
        store.table.read()
        if version == registry.last_number()
        else store.figures(version)
    )
    return compare_daily_metrics(store.figures(through=version - 1), after)
