"""Recommend programs based on each device's channel preferences.

A program's score is P(channel | device) * P(program | channel). The first term comes from the
device's own history and the second from all devices. For devices with little history, channel
preferences are smoothed towards overall channel popularity.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally.functions.viewing import has_mac
from airtally.operators.audience import sum_over_partition
from airtally.operators.joins import null_safe_join, look_up
from airtally.sources.tables import read_delivery, read_events, read_programs
from airtally.workspace import materialize, materialize_table

NUM_RECOMMENDATIONS = 10
# Weight of the global channel popularity prior, in units of a device's own interest.
PRIOR_INTEREST = 10.0


def compute_program_interest(events: DataFrame, programs: DataFrame) -> DataFrame:
    """Compute ``interest`` per device and known program, with one channel it was watched on."""
    return (
        events.filter(has_mac())
        .groupBy("mac", "program_id")
        .agg(F.log1p(F.count("*")).alias("interest"), F.max("chname").alias("channel"))
        .join(programs.select("program_id").distinct(), "program_id", "left_semi")
        # Round to fixed-point so that sums are order-independent and ties are preserved.
        .withColumn("interest", F.rint(F.col("interest") * 64) / 64)
    )


def rank_programs_by_popularity(program_interest: DataFrame) -> DataFrame:
    """Rank programs by popularity, both within their primary channel and globally.

    ``place`` is the rank and ``shelf`` is the channel, or null for the global ranking. Each
    ranking is bounded by the size of the program map, regardless of the number of devices.
    """
    primary_channel = F.mode("channel", deterministic=True)
    ranking_key = F.explode(F.array_distinct(F.array("home", F.lit(None)))).alias(
        "shelf"
    )
    popularity_window = Window.partitionBy("shelf").orderBy(
        F.desc("popularity"), "program_id"
    )
    return (
        program_interest.groupBy("program_id")
        .agg(F.sum("interest").alias("popularity"), primary_channel.alias("home"))
        .select("program_id", "popularity", ranking_key)
        .withColumn("place", F.row_number().over(popularity_window))
        .withColumn("shelf_popularity", sum_over_partition("popularity", "shelf"))
    )


def recommend_programs(
    events: DataFrame, programs: DataFrame, top_k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return each device's ``top_k`` programs among those that only other devices have watched.

    Scores decrease with rank, so only the first ``top_k`` unwatched programs in each popularity
    ranking are candidates. This gives an exact result without cross joining devices and programs.
    """
    program_interest = materialize(compute_program_interest(events, programs))
    rankings = materialize_table(rank_programs_by_popularity(program_interest))
    candidate_ranks = F.sequence(F.lit(1), F.array_size("seen") + top_k)
    candidates = (
        look_up(program_interest.repartition("mac"), rankings, "program_id")
        .groupBy("mac", "shelf")
        .agg(F.sum("interest").alias("interest"), F.collect_list("place").alias("seen"))
        .withColumn("all_interest", F.max("interest").over(Window.partitionBy("mac")))
        .withColumn(
            "place",
            F.explode(F.slice(F.array_except(candidate_ranks, "seen"), 1, top_k)),
        )
    )

    channel_affinity = F.when(
        F.col("shelf").isNotNull(), F.col("interest") / F.col("shelf_popularity")
    )
    prior = PRIOR_INTEREST / rankings.agg(F.max("shelf_popularity")).scalar()
    smoothed_affinity = (channel_affinity.otherwise(0) + prior) / (
        F.col("all_interest") + PRIOR_INTEREST
    )
    score_window = Window.partitionBy("mac").orderBy(F.desc("score"), "program_id")
    return (
        null_safe_join(candidates, rankings, ["shelf", "place"])
        .groupBy("mac", "program_id")
        .agg(F.max(smoothed_affinity * F.col("popularity")).alias("score"))
        .select(
            "mac",
            F.row_number().over(score_window).alias("position"),
            "program_id",
            "score",
        )
        .filter(F.col("position") <= top_k)
    )


def mark_hits(recommendations: DataFrame, holdout_events: DataFrame) -> DataFrame:
    """Add a ``hit`` column indicating whether the device later watched the program."""
    watched_programs = holdout_events.select(
        "mac", "program_id", F.lit(True).alias("hit")
    ).distinct()
    return (
        recommendations.join(watched_programs, ["mac", "program_id"], "left")
        .select(*recommendations.columns, "hit")
        .fillna({"hit": False})
    )


def run_program_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unwatched programs per device and evaluate them against the next delivery."""
    recommendations = recommend_programs(
        read_events(spark, data_dir), read_programs(spark, data_dir)
    )
    return mark_hits(recommendations, read_delivery(spark, data_dir))
