"""Audience segments: devices clustered by their genre distribution."""

import functools
import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.expressions import array_literal
from airtally.functions.viewing import has_mac
from airtally.operators.programs import with_program
from airtally.sinks.parquet import store_table
from airtally.sources.tables import read_events, read_programs
from airtally.steps import side_by_side
from airtally.workspace import materialize, resolve_output_folder

NUM_SEGMENTS = 6
# k-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
SEEDS = (1, 2, 3)
MAX_ITERATIONS = 100
TOLERANCE = 1e-3
_PROFILES_PER_TASK = 250_000


def build_genre_profiles(
    events: DataFrame, programs: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Return each device's ``profile`` (share of distinct events per genre) and the genre list.

    Partitioning and row order depend only on the device count and MAC address, so seeded sampling
    is reproducible.
    """
    genre_counts = materialize(
        with_program(events.filter(has_mac()).distinct(), programs)
        .filter(F.col("genre").isNotNull())
        .groupBy("mac", "genre")
        .count()
    )
    all_genres = F.sort_array(F.collect_set("genre"))
    genres, num_devices = genre_counts.agg(all_genres, F.count_distinct("mac")).first()
    profile = F.transform(
        array_literal(genres, "string"),
        lambda genre: F.zeroifnull(F.col("by_genre")[genre]) / F.col("events"),
    )
    profiles = (
        genre_counts.repartition(
            max(math.ceil(num_devices / _PROFILES_PER_TASK), 1), "mac"
        )
        .groupBy("mac")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("genre", "count"))).alias(
                "by_genre"
            ),
            F.sum("count").alias("events"),
        )
        .select("mac", profile.alias("profile"))
        .sortWithinPartitions("mac")
    )
    return materialize(profiles), genres


def segment_devices(profiles: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Add each profile's ``segment`` and its Euclidean ``distance`` from the segment's centroid.

    If k-means leaves a segment empty, the profile farthest from its centroid is reassigned to it.
    """
    assignments = _run_kmeans(profiles, num_segments)
    while True:
        centroids = _compute_centroids(assignments, num_segments)
        centroid = F.get(array_literal(centroids, "array<double>"), "segment")
        squared_diffs = F.zip_with("profile", centroid, lambda x, y: (x - y) * (x - y))
        distance = F.sqrt(
            F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        )
        with_distance = assignments.withColumn("distance", distance)
        if all(centroids):
            return with_distance
        outliers = with_distance.filter(F.col("distance") > 1e-9).orderBy(
            F.desc("distance"), "mac"
        )
        farthest = outliers.first()
        if farthest is None:
            return with_distance
        new_segment = F.when(
            F.col("profile") == array_literal(farthest.profile), centroids.index([])
        )
        assignments = assignments.withColumn(
            "segment", new_segment.otherwise(F.col("segment"))
        )


def describe_segments(assignments: DataFrame, genres: list[str]) -> DataFrame:
    """Return the segment size (``devices``) and ``mean_share`` for each segment and genre."""
    genre = F.get(array_literal(genres, "string"), "index").alias("genre")
    return _compute_mean_shares(assignments).select(
        "segment", "devices", genre, "mean_share"
    )


def _run_kmeans(profiles: DataFrame, num_segments: int) -> DataFrame:
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    features_df = profiles.withColumn("features", array_to_vector(F.col("profile")))
    kmeans = KMeans(
        k=num_segments, maxIter=MAX_ITERATIONS, tol=TOLERANCE, predictionCol="segment"
    )
    fit_tasks = (
        functools.partial(kmeans.fit, features_df, {kmeans.seed: seed})
        for seed in SEEDS
    )
    models = side_by_side(profiles.sparkSession, *fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return materialize(best_model.transform(features_df).drop("features"))


def _compute_mean_shares(assignments: DataFrame) -> DataFrame:
    return (
        assignments.select("segment", F.posexplode("profile").alias("index", "share"))
        .groupBy("segment", "index")
        .agg(F.count("*").alias("devices"), F.avg("share").alias("mean_share"))
    )


def _compute_centroids(assignments: DataFrame, num_segments: int) -> list[list[float]]:
    centroids = [[] for _ in range(num_segments)]
    for row in sorted(_compute_mean_shares(assignments).collect()):
        centroids[row.segment].append(row.mean_share)
    return centroids


def run_viewer_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster devices into six segments by genre distribution and write a segment summary."""
    profiles, genres = build_genre_profiles(
        read_events(spark, data_dir), read_programs(spark, data_dir)
    )
    assignments = segment_devices(profiles)
    store_table(
        describe_segments(assignments, genres),
        f"{resolve_output_folder(spark, output_dir)}/segments",
    )
    return assignments.select("mac", "segment", "distance")
