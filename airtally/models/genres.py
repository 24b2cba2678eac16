"""Impute missing genres in the program map from program titles and channels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.operators.audience import argmax
from airtally.operators.programs import deduplicate_programs
from airtally.sources.tables import read_events, read_programs
from airtally.workspace import materialize

# Programs with these id suffixes are held out from training so that accuracy can be measured.
HOLDOUT_ID_SUFFIXES = ("0", "5")
# Pseudo-count added to each feature, distributed across genres in proportion to their priors.
SMOOTHING = 4.0


def extract_program_features(programs: DataFrame, events: DataFrame) -> DataFrame:
    """Return each program's normalised genre as ``label`` and its features as ``clues``.

    The features are the title tokens and the program's most frequent channel.
    """
    primary_channels = (
        events.select("program_id", "chname")
        .dropna()
        .groupBy("program_id", "chname")
        .count()
        .groupBy("program_id")
        .agg(argmax("chname", "count").alias("home"))
    )
    title_tokens = F.regexp_extract_all(
        F.lower("program_name"), F.lit(r"[\p{L}\p{M}]+"), 0
    )
    channel_token = F.concat(F.lit("channel:"), F.lower(F.trim("home")))
    features = F.array_union(
        F.coalesce(title_tokens, F.array()), F.array_compact(F.array(channel_token))
    )
    label = F.nullif(F.lower(F.trim("genre")), F.lit(""))
    return (
        deduplicate_programs(programs)
        .join(primary_channels, "program_id", "left")
        .select("program_id", label.alias("label"), features.alias("clues"))
    )


def impute_genres(programs: DataFrame, events: DataFrame) -> DataFrame:
    """Predict the genre of every unlabelled or held-out program using naive Bayes.

    A feature only increases the scores of genres it co-occurs with in training. Each program is
    therefore scored only for those genres and the most common one; no other can rank first.
    """
    program_features = materialize(extract_program_features(programs, events))
    needs_prediction = F.col("label").isNull() | F.right("program_id", F.lit(1)).isin(
        *HOLDOUT_ID_SUFFIXES
    )
    train_df = program_features.filter(~needs_prediction).select(
        F.col("label").alias("genre"), "clues"
    )
    inference_df = program_features.filter(needs_prediction)

    prior = F.count("*") / train_df.agg(F.count("*")).scalar()
    priors = materialize(train_df.groupBy("genre").agg(prior.alias("prior")))
    feature_genre_groups = train_df.select(
        "genre", F.explode("clues").alias("clue")
    ).groupBy("clue", "genre")
    log_likelihood_ratio = F.log1p(F.col("count") / (SMOOTHING * F.col("prior")))
    most_common_genre = priors.agg(argmax("genre", "prior")).scalar()
    genre_scores = (
        inference_df.select("program_id", "label", F.explode("clues").alias("clue"))
        .join(feature_genre_groups.count(), "clue")
        .select("program_id", "label", "genre", "count")
        .union(inference_df.select("program_id", "label", most_common_genre, F.lit(0)))
        .join(priors, "genre", "left")
        .groupBy("program_id", "label", "genre", "prior")
        .agg(
            (F.log("prior") + F.sum(log_likelihood_ratio)).cast("float").alias("score")
        )
    )
    return genre_scores.groupBy("program_id", "label").agg(
        argmax("genre", "score").alias("predicted_genre")
    )


def run_genre_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict genres for unlabelled programs and for a 20% holdout of the labelled ones."""
    return impute_genres(read_programs(spark, data_dir), read_events(spark, data_dir))
