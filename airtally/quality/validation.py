"""Raw event validation: count rule violations and quarantine rows that the metrics would drop."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.clock import (
    event_epoch_seconds,
    has_valid_time,
    indexed_epoch_millis,
)
from airtally.functions.geo import parse_coordinates, has_valid_coordinates
from airtally.operators.joins import look_up
from airtally.schemas import EVENT_COLUMNS
from airtally.sinks.parquet import store_table
from airtally.sources.tables import read_events, read_programs
from airtally.steps import side_by_side
from airtally.workspace import resolve_output_folder

BAD_TIME = "bad_time"


def count_rule_violations(events: DataFrame, programs: DataFrame) -> DataFrame:
    """Count the events that violate each rule. An event can violate several rules."""
    known_programs = programs.select(
        "program_id", F.lit(True).alias("is_known")
    ).distinct()
    row_count = F.col("count")
    violations = {
        name: F.when(is_violated, row_count)
        for name, is_violated in _build_row_rules().items()
    }
    violations["repeated_row"] = row_count - 1
    totals = {**violations, "total_rows": row_count}
    return (
        look_up(
            events.groupBy(*EVENT_COLUMNS).count(),
            known_programs,
            "program_id",
            how="left",
        )
        .select("*", parse_coordinates())
        .agg(
            *(
                F.coalesce(F.sum(expr), F.lit(0)).alias(name)
                for name, expr in totals.items()
            )
        )
        .unpivot("total_rows", list(violations), "rule", "failed_rows")
        .select("rule", "failed_rows", "total_rows")
    )


def _build_row_rules() -> dict[str, Column]:
    def is_null_or_empty(name: str) -> Column:
        return F.col(name).isNull() | (F.col(name) == "")

    return {
        BAD_TIME: ~has_valid_time(),
        "missing_mac": is_null_or_empty("mac"),
        "missing_channel": is_null_or_empty("chname"),
        "missing_code": is_null_or_empty("code"),
        "bad_position": F.col("geo_location").isNotNull() & ~has_valid_coordinates(),
        "bad_indextime": indexed_epoch_millis().isNull(),
        "unknown_program": F.col("program_id").isNotNull() & F.col("is_known").isNull(),
    }


def split_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split all events into accepted and rejected ones, adding a ``reason`` to the rejected."""
    rejected = events.filter(~has_valid_time()).withColumn("reason", F.lit(BAD_TIME))
    return events.filter(has_valid_time()), rejected


def find_unmapped_programs(events: DataFrame, programs: DataFrame) -> DataFrame:
    """Find program ids missing from the mapping, with where and when they occur to help fix it."""
    program_events = events.filter(F.col("program_id").isNotNull())
    return (
        look_up(
            program_events,
            programs.select("program_id").distinct(),
            "program_id",
            how="left_anti",
        )
        .withColumn("seen", F.timestamp_seconds(event_epoch_seconds()))
        .groupBy("program_id")
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("mac").alias("devices"),
            F.mode("chname", deterministic=True).alias("top_channel"),
            F.min("seen").alias("first_seen"),
            F.max("seen").alias("last_seen"),
        )
    )


def run_validate_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split events into accepted and quarantined tables, and count violations per rule."""
    events = read_events(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    accepted, rejected = split_events(events)
    violations = count_rule_violations(events, read_programs(spark, data_dir))
    report, _, _ = side_by_side(
        spark,
        lambda: store_table(violations, f"{folder}/event_faults"),
        lambda: store_table(accepted, f"{folder}/accepted_events"),
        lambda: store_table(rejected, f"{folder}/quarantined_events"),
    )
    return report


def run_unmapped_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report program ids that devices send but that are missing from the program mapping."""
    return find_unmapped_programs(
        read_events(spark, data_dir), read_programs(spark, data_dir)
    )
