"""Test that approximate metrics stay within their documented error bounds."""

import bisect
import collections

from airtally.metrics import estimates, switching
from tests.support import (
    event,
    frame,
    parametrize_data_dirs,
    collect_rows,
    run_timeline_query,
)


@parametrize_data_dirs("odd_dir", "large_dir")
def test_approx_reach_is_within_tolerance_for_every_period(spark, data_dir):
    exact = run_timeline_query(
        data_dir,
        """, visits AS (SELECT DISTINCT mac, channel, date FROM watched),
        dates AS (SELECT DISTINCT date FROM visits)
        SELECT channel, a.date, b.date, count(DISTINCT mac)
        FROM visits, dates AS a, dates AS b
        WHERE visits.date BETWEEN a.date AND b.date
        GROUP BY ALL""",
    )
    estimated = collect_rows(estimates.run_approx_reach_any_period(spark, data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for (*_, estimate), (*_, exact_reach) in zip(estimated, exact):
        assert abs(estimate - exact_reach) <= 0.05 * exact_reach


def assert_frequency_estimates(estimated_counts: dict, exact_counts: dict) -> None:
    total = sum(exact_counts.values())
    assert {
        program_id
        for program_id, count in exact_counts.items()
        if count >= 0.002 * total
    } <= set(estimated_counts)
    for program_id, estimate in estimated_counts.items():
        assert exact_counts[program_id] >= 0.001 * total
        assert abs(estimate - exact_counts[program_id]) <= 0.0005 * total


@parametrize_data_dirs("odd_dir", "large_dir")
def test_reports_all_frequent_programs_and_no_rare_ones(spark, data_dir):
    exact = run_timeline_query(
        data_dir, "SELECT program_id, count(program_id) FROM events GROUP BY 1"
    )
    estimated = collect_rows(estimates.run_approx_frequent_programs(spark, data_dir))
    assert_frequency_estimates(dict(estimated), dict(exact))


def test_finds_frequent_programs_when_cardinality_exceeds_sketch_capacity(spark):
    program_ids = [
        f"rare {n}" if n % 3 else "hot" if n % 300 else f"warm {n % 600}"
        for n in range(150_000)
    ]
    events_df = frame(
        spark, [event("A", "", program_id=program_id) for program_id in program_ids]
    ).repartition(3)
    assert_frequency_estimates(
        dict(collect_rows(estimates.estimate_frequent_programs(events_df))),
        collections.Counter(program_ids),
    )


@parametrize_data_dirs("odd_dir", "large_dir")
def test_dwell_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact = run_timeline_query(
        data_dir,
        """, changes AS (
            FROM second_winners
            QUALIFY channel IS DISTINCT FROM
                lag(channel) OVER (PARTITION BY mac ORDER BY event_time)
        ),
        stays AS (
            SELECT channel, lead(event_time) OVER (PARTITION BY mac ORDER BY event_time) AS left_at,
                date_diff('second', event_time, left_at) AS dwell
            FROM changes
        )
        SELECT channel, list(dwell ORDER BY dwell)
        FROM stays
        WHERE channel IS NOT NULL AND dwell IS NOT NULL
        GROUP BY channel""",
    )
    estimated = collect_rows(switching.run_approx_dwell_quantiles(spark, data_dir))
    assert [row[:2] for row in estimated] == [
        (channel, len(dwell_times)) for channel, dwell_times in exact
    ]
    for (_, dwell_count, *quantiles), (_, dwell_times) in zip(estimated, exact):
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect.bisect_left(dwell_times, value) + 1
            max_rank = bisect.bisect_right(dwell_times, value)
            tolerance = 0.005 * dwell_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * dwell_count
                <= max_rank + tolerance
            )


def test_stored_panel_weights_sum_to_device_count(spark, odd_dir, tmp_path):
    estimates.run_panel_sample_ratings(spark, odd_dir, str(tmp_path))
    [(device_count,)] = run_timeline_query(odd_dir, "SELECT devices FROM extent")
    weights = [
        weight for _, weight in collect_rows(spark.read.parquet(f"{tmp_path}/panel"))
    ]
    assert weights == [device_count / 2] * 2
