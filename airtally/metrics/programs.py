"""Audience metrics for programs and genres. Only minutes on a channel count as viewing."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally.functions.clock import (
    MINUTES_PER_DAY,
    MINUTES_PER_HOUR,
    epoch_day_to_date_col,
    epoch_minute_to_timestamp,
)
from airtally.functions.viewing import has_channel
from airtally.operators.audience import (
    aggregate_audience_by_channel,
    count_distinct_viewers,
    share_of_partition,
    sum_over_partition,
    viewer_minutes,
)
from airtally.operators.audience_curve import build_audience_curve
from airtally.operators.joins import look_up
from airtally.operators.programs import with_program
from airtally.operators.spans import (
    device_timeline_window,
    merge_adjacent_channel_spans,
    split_spans_by_period,
    split_spans_by_day,
    explode_minutes,
    build_viewer_spans,
)
from airtally.sources.tables import read_events, read_programs
from airtally.workspace import materialize, materialize_table

TOP_RANKS = 10
# Equal-length dayparts, starting at midnight.
DAYPARTS = ("night", "morning", "afternoon", "evening")


def compute_program_statistics(events: DataFrame, programs: DataFrame) -> DataFrame:
    """Compute viewing time, viewers, channel count and reach per program and date."""
    watched_program_id = F.when(has_channel(), F.col("program_id"))
    spans = build_viewer_spans(events, "channel", "program_id").withColumn(
        "program_id", watched_program_id
    )
    daily_program_stats = (
        aggregate_audience_by_channel(split_spans_by_day(spans), "day", "program_id")
        .groupBy("day", "program_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("viewer_minutes", "viewers", "day_openers")
            ),
            F.count("channel").alias("channels"),
        )
        .withColumn(
            "reach", F.col("viewers") / sum_over_partition("day_openers", "day")
        )
        .filter(F.col("program_id").isNotNull())
    )
    return with_program(daily_program_stats, programs).select(
        "program_id",
        epoch_day_to_date_col().alias("date"),
        "program_name",
        "genre",
        "viewer_minutes",
        "viewers",
        "channels",
        (F.col("viewer_minutes") / F.col("viewers")).alias("average_minutes"),
        "reach",
    )


def get_top_programs_by_genre(
    events: DataFrame, programs: DataFrame, max_rank: int = TOP_RANKS
) -> DataFrame:
    """Return the most watched programs per genre over the whole period, including ties."""
    program_audiences = (
        build_viewer_spans(events, "channel", "program_id")
        .filter(has_channel())
        .groupBy("program_id")
        .agg(viewer_minutes(), count_distinct_viewers())
    )
    rank = F.dense_rank().over(
        Window.partitionBy("genre").orderBy(F.desc("viewer_minutes"))
    )
    return (
        with_program(program_audiences, programs)
        .filter(F.col("genre").isNotNull())
        .select("program_id", "genre", "program_name", "viewer_minutes", "viewers")
        .withColumn("rank", rank)
        .filter(F.col("rank") <= max_rank)
    )


def compute_genre_daypart_share(events: DataFrame, programs: DataFrame) -> DataFrame:
    """Compute audience and share per genre, date and daypart; unknown programs get a null genre."""
    spans = build_viewer_spans(events, "channel", "program_id").filter(has_channel())
    num_dayparts = len(DAYPARTS)
    return (
        split_spans_by_period(
            with_program(spans, programs), "part", MINUTES_PER_DAY // num_dayparts
        )
        .groupBy("part", "genre")
        .agg(viewer_minutes(), count_distinct_viewers())
        .select(
            epoch_day_to_date_col(F.floor(F.col("part") / num_dayparts)).alias("date"),
            F.get(
                F.lit(list(DAYPARTS)), F.pmod("part", num_dayparts).cast("int")
            ).alias("daypart"),
            "genre",
            "viewer_minutes",
            "viewers",
            share_of_partition("viewer_minutes", "part").alias("share"),
        )
    )


def program_lead_in(events: DataFrame) -> DataFrame:
    """Count the viewers each program inherits from its lead-in, per channel and date."""
    is_same_channel = F.lag("channel").over(device_timeline_window()) == F.col(
        "channel"
    )
    prev_program = F.lag("to_program").over(device_timeline_window())
    spans = (
        build_viewer_spans(events, "channel", "program_id")
        .withColumnRenamed("program_id", "to_program")
        .withColumn(
            "lead_in",
            F.when(
                is_same_channel & (prev_program != F.col("to_program")), prev_program
            ),
        )
        .filter(has_channel() & F.col("to_program").isNotNull())
    )
    # Every segment is counted under a null from_program, which gives the program's total audience.
    # A segment that starts with a program transition is also counted under the previous program.
    is_transition = F.col("lead_in").isNotNull() & (
        F.col("start_minute") == F.col("minute")
    )
    null_program = F.lit(None).cast("string")
    from_programs = F.when(is_transition, F.array(null_program, "lead_in")).otherwise(
        F.array(null_program)
    )
    program_viewers = F.max("viewers").over(
        Window.partitionBy("channel", "day", "to_program")
    )
    return (
        split_spans_by_day(spans)
        .withColumn("from_program", F.explode(from_programs))
        .groupBy("channel", "day", "from_program", "to_program")
        .agg(count_distinct_viewers())
        .select(
            "channel",
            epoch_day_to_date_col().alias("date"),
            "from_program",
            "to_program",
            F.col("viewers").alias("inherited_viewers"),
            program_viewers.alias("program_viewers"),
            (F.col("viewers") / program_viewers).alias("inherited_share"),
        )
        .filter(F.col("from_program").isNotNull())
    )


def infer_aired_schedule(spans: DataFrame) -> DataFrame:
    """Infer each channel's airings (``on_air`` to ``off_air``) by majority vote of its devices."""
    program_segments = split_spans_by_day(
        spans.filter(has_channel() & F.col("program_id").isNotNull())
    )
    viewer_counts = build_audience_curve(
        program_segments, "day", "channel", "program_id"
    ).repartition("day", "channel")
    rank_window = Window.partitionBy("minute", "day", "channel").orderBy(
        F.desc("viewers"), "program_id"
    )
    # Gaps and islands: minute minus row number is constant over a program's consecutive minutes.
    program_window = Window.partitionBy("channel", "program_id").orderBy("minute")
    return (
        explode_minutes(viewer_counts)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") == 1)
        .withColumn("airing", F.col("minute") - F.row_number().over(program_window))
        .groupBy("channel", "program_id", "airing")
        .agg(F.min("minute").alias("on_air"), (F.max("minute") + 1).alias("off_air"))
        .drop("airing")
    )


def program_airings(events: DataFrame) -> DataFrame:
    """Compute the audience of each inferred airing from all devices on its channel at the time.

    The range join is binned by channel and clock hour, so a channel span is compared with at most
    60 airings for each hour it covers.
    """
    spans = materialize(build_viewer_spans(events, "channel", "program_id"))
    on_air = F.col("on_air")
    off_air = F.col("off_air")
    hour_bins = F.sequence(
        *(F.floor(bound / MINUTES_PER_HOUR) for bound in (on_air, off_air - 1))
    )
    airings = materialize_table(
        infer_aired_schedule(spans).withColumn("hour", F.explode(hour_bins))
    )
    channel_spans = split_spans_by_period(
        merge_adjacent_channel_spans(spans), "hour", MINUTES_PER_HOUR
    )
    overlap_bounds = {
        "start_minute": F.greatest("start_minute", on_air),
        "end_minute": F.least("end_minute", off_air),
    }
    return (
        look_up(channel_spans, airings, "channel", "hour")
        .withColumns(overlap_bounds)
        .filter(F.col("start_minute") < F.col("end_minute"))
        .groupBy("channel", "program_id", "on_air", "off_air")
        .agg(viewer_minutes(), count_distinct_viewers())
        .select(
            "channel",
            epoch_minute_to_timestamp(on_air).alias("airing_start"),
            "program_id",
            (off_air - on_air).alias("airing_minutes"),
            "viewers",
            (F.col("viewer_minutes") / (off_air - on_air)).alias("average_audience"),
        )
    )


def run_program_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily audience, viewing time and reach of each program."""
    return compute_program_statistics(
        read_events(spark, data_dir), read_programs(spark, data_dir)
    )


def run_top_programs_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most watched programs of each genre."""
    return get_top_programs_by_genre(
        read_events(spark, data_dir), read_programs(spark, data_dir)
    )


def run_genre_daypart_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's share of viewing by date and daypart."""
    return compute_genre_daypart_share(
        read_events(spark, data_dir), read_programs(spark, data_dir)
    )


def run_program_lead_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the audience each program inherits from the preceding one."""
    return program_lead_in(read_events(spark, data_dir))


def run_program_airings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schedule from device events and compute the audience of each airing."""
    return program_airings(read_events(spark, data_dir))
