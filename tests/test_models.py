"""Test models against brute-force implementations, synthetic ground truth or held-out data."""

import collections
import datetime
import itertools
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from airtally.models import (
    attention,
    channel_network,
    forecast,
    genres,
    lapse,
    lookalikes,
    reach_plan,
    recommendations,
    segments,
)
from airtally.sources.tables import read_events, read_programs
from tests.support import (
    event,
    frame,
    parametrize_data_dirs,
    collect_rows,
    run_timeline_query,
    write_tables,
)

TARGET_DATE = datetime.date(2024, 3, 3)
START_TIME = datetime.datetime(2024, 3, 1)


def group_into_sets(rows) -> dict:
    grouped = collections.defaultdict(set)
    for *key, member in rows:
        grouped[key[0] if len(key) == 1 else tuple(key)].add(member)
    return grouped


def timestamp_at_minute(minute: int) -> datetime.datetime:
    return START_TIME + datetime.timedelta(minutes=minute)


@parametrize_data_dirs("odd_dir", "medium_dir")
def test_reach_plan_matches_reference_greedy_search(spark, data_dir):
    devices_by_slot = group_into_sets(
        run_timeline_query(
            data_dir, "SELECT DISTINCT channel, hour(datetime), mac FROM watched"
        )
    )
    expected_plan, covered = [], set()
    for step in range(1, 11):
        best_slot = min(
            devices_by_slot,
            key=lambda slot: (-len(devices_by_slot[slot] - covered), slot),
        )
        if new_devices := devices_by_slot[best_slot] - covered:
            covered |= new_devices
            expected_plan.append((step, *best_slot, len(new_devices), len(covered)))
    assert (
        collect_rows(reach_plan.run_greedy_reach_plan(spark, data_dir)) == expected_plan
    )


@parametrize_data_dirs("odd_dir", "medium_dir")
def test_flow_rank_matches_stationary_distribution(spark, data_dir):
    switches = run_timeline_query(
        data_dir, "SELECT from_channel, to_channel FROM switches"
    )
    channel_names = sorted(set(itertools.chain(*switches)))
    counts = np.zeros((len(channel_names), len(channel_names)))
    for source, target in switches:
        counts[channel_names.index(source), channel_names.index(target)] += 1
    out_weights = np.where(counts.any(axis=1, keepdims=True), counts, 1)
    transition_matrix = 0.85 * out_weights / out_weights.sum(
        axis=1, keepdims=True
    ) + 0.15 / len(channel_names)

    results = collect_rows(channel_network.run_channel_flow_rank(spark, data_dir))
    channels, scores, inbound_counts = zip(*results)
    assert (list(channels), list(inbound_counts)) == (
        channel_names,
        counts.sum(axis=0).tolist(),
    )
    assert scores == pytest.approx(
        np.linalg.matrix_power(transition_matrix, 512)[0], abs=2e-9
    )


def test_communities_recover_planted_clusters_despite_channel_surfing(spark):
    rng = random.Random(1)
    clusters = [
        [f"{genre} {number}" for number in range(5)]
        for genre in ("kids", "news", "sport")
    ]
    events = [
        event(None, START_TIME, "kids 0"),
        event("box 0", timestamp_at_minute(200), None),
    ]
    for device, minute in itertools.product(range(90), range(0, 120, 10)):
        preferred_channels = clusters[device % 3 if minute else device % 2]
        events.append(
            event(
                f"box {device}",
                timestamp_at_minute(minute),
                rng.choice(rng.choice(clusters)),
            )
        )
        events.append(
            event(
                f"box {device}",
                timestamp_at_minute(minute + 1),
                rng.choice(preferred_channels),
            )
        )
    communities_df = channel_network.detect_channel_communities(frame(spark, events))
    communities = group_into_sets(
        collect_rows(communities_df.select("community", "channel"))
    )
    assert sorted(map(sorted, communities.values())) == clusters


def test_communities_align_with_unseen_genre_labels(spark, large_dir):
    main_genres = run_timeline_query(
        large_dir,
        """SELECT chname, mode(genre) FROM events JOIN programs USING (program_id)
        WHERE chname <> '' GROUP BY chname HAVING count(*) > 300""",
    )
    communities_df = channel_network.run_channel_communities(spark, large_dir)
    community_by_channel = dict(
        collect_rows(communities_df.select("channel", "community"))
    )
    pairs = list(itertools.combinations(main_genres, 2))
    same_community = np.array(
        [community_by_channel[a] == community_by_channel[b] for (a, _), (b, _) in pairs]
    )
    same_genre = np.array([a == b for (_, a), (_, b) in pairs])
    assert (
        same_community[same_genre].mean() > 0.8
        and same_community[~same_genre].mean() < 0.2
    )


@parametrize_data_dirs("odd_dir", "large_dir")
def test_lookalikes_have_exact_jaccard_scores_and_are_near_optimal(spark, data_dir):
    query = "SELECT DISTINCT mac, chname FROM events WHERE mac IS NOT NULL AND chname IS NOT NULL"
    channel_sets = group_into_sets(run_timeline_query(data_dir, query))

    def jaccard(a: str, b: str) -> float:
        return len(channel_sets[a] & channel_sets[b]) / len(
            channel_sets[a] | channel_sets[b]
        )

    results = sorted(
        lookalikes.run_lookalike_devices(spark, data_dir).collect(),
        key=lambda row: (row.mac, -row.similarity, row.neighbour),
    )
    assert all(
        a != b and 0 < similarity == jaccard(a, b) for a, b, similarity, _ in results
    )
    for _, rows in itertools.groupby(results, lambda row: row.mac):
        positions = [row.position for row in rows]
        assert positions == [1, 2, 3, 4, 5][: len(positions)]
    exact_top_scores = (
        sorted(jaccard(a, b) for b in channel_sets if a != b)[-5:] for a in channel_sets
    )
    assert sum(row.similarity for row in results) >= 0.95 * sum(
        map(sum, exact_top_scores)
    )


def best_kmeans_squared_error(
    profiles: np.ndarray, n_clusters: int, n_init: int = 200
) -> float:
    """Return the lowest sum of squared errors over ``n_init`` randomly initialized k-means runs."""
    rng, errors = np.random.default_rng(0), []
    for _ in range(n_init):
        centroids = rng.choice(profiles, n_clusters, replace=False)
        for _ in range(15):
            squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [profiles[labels == label].mean(axis=0) for label in set(labels)]
            )
        errors.append(squared_distances.min(axis=1).sum())
    return min(errors)


@parametrize_data_dirs("odd_dir", "medium_dir", "large_dir")
def test_segments_are_near_optimal_clusters_of_genre_profiles(
    spark, data_dir, tmp_path
):
    genre_counts = run_timeline_query(
        data_dir,
        """SELECT mac, genre, count(*)
        FROM (SELECT DISTINCT * FROM events) JOIN programs USING (program_id)
        WHERE mac IS NOT NULL AND genre IS NOT NULL
        GROUP BY ALL""",
    )
    counts = pd.DataFrame(genre_counts).pivot(index=0, columns=1, values=2).fillna(0)
    results = collect_rows(segments.run_viewer_segments(spark, data_dir, str(tmp_path)))
    macs, labels, distances = zip(*results)
    profiles, labels = counts.div(counts.sum(axis=1), axis=0).to_numpy(), np.array(
        labels
    )
    assert (list(macs), set(labels)) == (list(counts.index), set(range(6)))

    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(6)])
    assert distances == pytest.approx(
        np.linalg.norm(profiles - centroids[labels], axis=1), abs=1e-8
    )
    min_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2).min(axis=1)
    assert np.isclose(distances, min_distances).mean() >= 0.98
    if len(macs) >= 100:
        assert np.square(distances).sum() <= 1.2 * best_kmeans_squared_error(
            profiles, 6
        )
    segment_sizes_df = (
        spark.read.parquet(f"{tmp_path}/segments")
        .select("segment", "devices")
        .distinct()
    )
    assert dict(collect_rows(segment_sizes_df)) == collections.Counter(labels)


@pytest.mark.parametrize("different", [1, 6])
def test_all_segments_are_used_given_enough_distinct_profiles(spark, different):
    shares = [0.0] * 200 + [number / 100 for number in range(different)]
    rows = [(str(device), [share, 1 - share]) for device, share in enumerate(shares)]
    profiles_df = spark.createDataFrame(rows, "mac string, profile array<double>")
    results = collect_rows(
        segments.segment_devices(profiles_df).select("segment", "distance")
    )
    assert set(results) == {(segment, 0) for segment in range(different)}


def test_segments_are_independent_of_input_partitioning(spark, medium_dir):
    def assign_segments(events_df):
        profiles_df, _ = segments.build_genre_profiles(
            events_df, read_programs(spark, medium_dir)
        )
        return collect_rows(
            segments.segment_devices(profiles_df).select("mac", "segment")
        )

    events_df = read_events(spark, medium_dir)
    assert assign_segments(events_df) == assign_segments(events_df.repartition(5))


@pytest.mark.parametrize(
    "data_dir, lead",
    [("odd_dir", 0), ("medium_dir", 1), ("large_dir", 1.3)],
    indirect=["data_dir"],
)
def test_recommendations_are_unwatched_programs_and_beat_popularity_baseline(
    spark, data_dir, lead
):
    query_template = "SELECT mac, program_id FROM {} JOIN programs USING (program_id) WHERE mac IS NOT NULL"
    watched, held_out = (
        group_into_sets(run_timeline_query(data_dir, query_template.format(table)))
        for table in ("events", "next_delivery")
    )
    viewer_counts = collections.Counter(itertools.chain(*watched.values()))
    popular_programs = sorted(
        viewer_counts, key=lambda program: (-viewer_counts[program], program)
    )
    results = collect_rows(recommendations.run_program_recommendations(spark, data_dir))
    rows_by_device = {
        mac: list(rows) for mac, rows in itertools.groupby(results, lambda row: row[0])
    }

    baseline_hits = 0
    for mac, seen in watched.items():
        unseen, rows = [
            program for program in popular_programs if program not in seen
        ], rows_by_device.pop(mac, [])
        baseline_hits += len(held_out[mac].intersection(unseen[:10]))
        assert [row[1] for row in rows] == list(range(1, len(unseen[:10]) + 1))
        assert len({row[2] for row in rows}.intersection(unseen)) == len(rows)
        assert all(row[3] >= next_row[3] for row, next_row in itertools.pairwise(rows))
        assert all(hit == (program in held_out[mac]) for _, _, program, _, hit in rows)
    assert not rows_by_device
    assert sum(row[-1] for row in results) >= lead * baseline_hits


@parametrize_data_dirs("odd_dir", "medium_dir", "large_dir")
def test_forecast_beats_previous_day_baseline(spark, data_dir):
    hourly_counts = run_timeline_query(
        data_dir,
        """SELECT channel, date_trunc('hour', event_time), count(DISTINCT mac)
        FROM timed WHERE mac IS NOT NULL AND channel IS NOT NULL GROUP BY ALL""",
    )
    audience = collections.Counter(
        {(channel, hour): viewers for channel, hour, viewers in hourly_counts}
    )
    results = collect_rows(forecast.run_hourly_audience_forecast(spark, data_dir))
    known_channels = sorted(
        {channel for channel, hour in audience if hour.date() < TARGET_DATE}
    )
    hours = [
        datetime.datetime.combine(TARGET_DATE, datetime.time(hour))
        for hour in range(24)
    ]
    assert [row[:2] for row in results] == list(
        itertools.product(known_channels, hours)
    )
    assert all(row[2] >= 0 and row[3] == audience[row[:2]] for row in results)

    one_day = datetime.timedelta(days=1)
    naive_error = sum(
        (audience[channel, hour - one_day] - actual) ** 2
        for channel, hour, _, actual in results
    )
    assert (
        sum((predicted - actual) ** 2 for *_, predicted, actual in results)
        <= 0.9 * naive_error
    )


@pytest.mark.parametrize(
    "data_dir, least_auc",
    [("odd_dir", 0), ("medium_dir", 0.65), ("large_dir", 0.78)],
    indirect=["data_dir"],
)
def test_lapse_risk_ranks_lapsed_devices_higher(spark, data_dir, least_auc):
    expected_labels = run_timeline_query(
        data_dir,
        f"""SELECT mac, NOT bool_or(event_time::DATE = '{TARGET_DATE}')
        FROM timed WHERE mac IS NOT NULL GROUP BY mac HAVING min(event_time) < '{TARGET_DATE}'""",
    )
    macs, risks, lapsed = zip(
        *collect_rows(lapse.run_device_lapse_risk(spark, data_dir))
    )
    assert list(zip(macs, lapsed)) == expected_labels
    risks, lapsed = np.array(risks), np.array(lapsed)
    assert ((risks >= 0) & (risks <= 1)).all()
    assert (
        np.sign(risks[lapsed][:, None] - risks[~lapsed]).mean() + 1
    ) / 2 >= least_auc
    if len(macs) >= 1000:
        assert risks.mean() == pytest.approx(lapsed.mean(), abs=0.1)


def test_lapse_model_respects_training_window(spark):
    active_days = {"steady": range(1, 7), "lapsed once": (1, 3, 4, 5, 6)}
    events = [
        event(mac, f"2024-03-0{day} 12:00:00")
        for mac in active_days
        for day in active_days[mac]
    ]

    def predict_risks(training_days: int) -> list[float]:
        risks_df = lapse.device_lapse_risk(
            frame(spark, events), datetime.date(2024, 3, 6), training_days
        )
        return [risk for _, risk, _ in collect_rows(risks_df)]

    inactive_day_rates = pytest.approx([2 / 7, 1 / 7])
    assert (
        predict_risks(3) == inactive_day_rates
        and predict_risks(4) != inactive_day_rates
    )


@pytest.mark.parametrize(
    "model", [forecast.hourly_audience_forecast, lapse.device_lapse_risk]
)
def test_predictions_do_not_leak_data_from_target_date_onward(spark, medium_dir, model):
    target_date = TARGET_DATE - datetime.timedelta(days=1)
    events_df = read_events(spark, medium_dir)
    history_df = events_df.where(F.col("eventdate") < str(target_date))
    full_predictions_df, history_predictions_df = (
        model(df, target_date).drop("actual", "lapsed")
        for df in (events_df, history_df)
    )
    assert collect_rows(full_predictions_df) == collect_rows(history_predictions_df)


@parametrize_data_dirs("sample_dir", "large_dir")
def test_genre_imputation_beats_majority_class_baseline(spark, data_dir):
    results = collect_rows(genres.run_genre_imputation(spark, data_dir))
    held_out = [(label, predicted) for _, label, predicted in results if label]
    majority_class_count = max(
        collections.Counter(label for label, _ in held_out).values()
    )
    assert sum(a == b for a, b in held_out) - majority_class_count >= 0.4 * len(
        held_out
    )


def test_held_out_labels_are_reported_but_excluded_from_training(spark, odd_dir):
    events_df = read_events(spark, odd_dir)
    programs_df = read_programs(spark, odd_dir)
    masked_genre = F.when(F.col("program_id").isin("10", "15"), "secret").otherwise(
        F.col("genre")
    )
    results = collect_rows(genres.impute_genres(programs_df, events_df))
    masked_results = collect_rows(
        genres.impute_genres(programs_df.withColumn("genre", masked_genre), events_df)
    )
    assert dict(row[:2] for row in results) == {
        "10": "news",
        "11": None,
        "13": None,
        "15": "news",
    }
    assert {row[2] for row in results} <= {"drama", "kids", "news"}
    assert [row[2] for row in results] == [row[2] for row in masked_results]


def test_attention_model_discounts_idle_devices_but_not_active_viewers(spark, tmp_path):
    events = [
        event(
            f"{channel} {device}",
            timestamp_at_minute(minute),
            channel,
            "SVOL" if is_active else "SBEAT",
        )
        for device in range(5)
        for minute in range(0, 601, 10)
        for channel, is_active in (("Watched", True), ("Left on", minute <= 60))
    ]
    events += [event(None, START_TIME, "Left on"), event("odd", START_TIME, None, None)]
    data_dir = write_tables(tmp_path, raw_viewership_data=events)
    idle_row, active_row = collect_rows(
        attention.run_unattended_viewing_model(spark, data_dir)
    )
    assert idle_row[2] == active_row[2] == active_row[3] == pytest.approx(5 * 601 / 60)
    assert 1 < idle_row[3] / 5 < 2


@parametrize_data_dirs("odd_dir", "medium_dir")
def test_attention_curve_is_non_increasing_and_only_discounts_filled_hours(
    spark, data_dir, tmp_path
):
    results = collect_rows(
        attention.run_unattended_viewing_model(spark, data_dir, str(tmp_path))
    )
    filled_hours_query = "SELECT channel, date, count(*) / 60 FROM watched GROUP BY ALL"
    assert [row[:3] for row in results] == run_timeline_query(
        data_dir, filled_hours_query
    )
    assert all(0 <= row[3] <= row[2] for row in results)
    curve = [
        row[-1]
        for row in collect_rows(spark.read.parquet(f"{tmp_path}/attention_curve"))
    ]
    assert curve[0] == 1 and curve == sorted(curve, reverse=True)


def test_attended_hours_are_closer_to_people_meter_than_filled_hours(spark, large_dir):
    meter_path = f"{large_dir}/people_meter.parquet"
    measured = run_timeline_query(
        large_dir,
        f"""SELECT date, count(*) / 60 FROM watched SEMI JOIN '{meter_path}' AS meter
        ON watched.mac = meter.mac AND datetime >= attended_from AND datetime < attended_until
        WHERE date <= '{TARGET_DATE}' GROUP BY date""",
    )
    events_df = read_events(spark, large_dir)
    metered_df = events_df.join(spark.read.parquet(meter_path), "mac", "semi")
    curve = attention.attention_curve(attention.aggregate_idle_minutes(events_df))
    hours_by_date = attention.attended_hours(
        attention.aggregate_idle_minutes(metered_df), curve
    ).groupBy("date")
    estimated = {
        row[0]: row[1:]
        for row in hours_by_date.sum("filled_hours", "attended_hours").collect()
    }
    relative_errors = [
        np.abs(np.array(estimated[date]) / measured_hours - 1)
        for date, measured_hours in measured
    ]
    filled_error, attended_error = np.mean(relative_errors, axis=0)
    assert attended_error < filled_error / 2
