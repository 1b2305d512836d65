"""Test the scalable operators against brute-force implementations on skewed data with one hot key."""

from __future__ import annotations

import bisect
import random
from collections import Counter
from datetime import date, timedelta
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from dunlake.operators import spreading
from dunlake.operators.combine import (
    join_in_blocks,
    join_nearest_day,
    lookup,
    full_outer_join,
)
from dunlake.operators.components import connected_components
from dunlake.operators.ordering import (
    SlicedWindows,
    Windows,
    apply_skew_aware_windows,
    number_rows,
)
from dunlake.operators.sketches import frequent_values, weighted_quantiles
from dunlake.sources.records import from_records
from tests.support import assert_rows_equal, final_plan, settings

pytestmark = pytest.mark.usefixtures("spread_out")

FORCE_SKEW_JOIN_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}


@pytest.fixture(scope="module")
def groups() -> list[list[tuple]]:
    """Return ordered (key, position, value) rows grouped by key. The hot key has a long run of null values."""
    rng = random.Random(4)
    keys = sorted(rng.choice([5, 5, 5, -1, rng.randrange(30)]) for _ in range(600))
    rows = [
        (None if key < 0 else key, n, None if 200 < n < 420 or n % 3 else n - 300)
        for n, key in enumerate(keys)
    ]
    return [list(group) for _, group in groupby(rows, key=lambda row: row[0])]


@pytest.fixture
def shuffled(spark, groups):
    rows = [row for group in groups for row in group]
    return from_records(
        spark,
        random.Random(5).sample(rows, len(rows)),
        "key long, position long, value long",
    )


@pytest.fixture(params=[Windows, SlicedWindows])
def windows(request) -> Windows:
    return request.param()


def test_running_totals(windows, shuffled, groups):
    expected = [
        (*row, total)
        for g in groups
        for row, total in zip(g, accumulate(row[2] or 0 for row in g))
    ]
    assert_rows_equal(
        windows.running_total(shuffled, ["key"], ["position"], "value", "so_far"),
        expected,
    )


def test_previous_rows(windows, shuffled, groups):
    expected = [
        (*row, prev and (prev[1],))
        for group in groups
        for prev, row in zip([None, *group], group)
    ]
    result = windows.with_previous(
        shuffled, ["key"], ["position"], "previous"
    ).collect()
    assert_rows_equal(
        [(*row[:3], row.previous and tuple(row.previous)) for row in result], expected
    )


def test_forward_fill_handles_long_run_of_nulls(windows, shuffled, groups):
    def forward_fill(group):
        return accumulate(
            (row[2] for row in group),
            lambda last, value: last if value is None else value,
        )

    expected = [
        (*row[:2], value)
        for group in groups
        for row, value in zip(group, forward_fill(group))
    ]
    assert_rows_equal(
        windows.forward_fill(shuffled, ["key"], ["position"], ["value"]), expected
    )


def test_only_oversized_groups_are_sliced(shuffled, groups):
    def add_sliced_flag(df, windows):
        return df.withColumn("sliced", F.lit(isinstance(windows, SlicedWindows)))

    expected = [(*row, len(group) > 50) for group in groups for row in group]
    assert_rows_equal(
        apply_skew_aware_windows(shuffled, "key", add_sliced_flag, max_group_rows=50),
        expected,
    )


def test_window_tasks_scale_with_row_count_despite_few_shuffle_partitions(
    spark, monkeypatch
):
    def tag_task(df, windows):
        task = F.struct(F.lit(type(windows).__name__), F.spark_partition_id())
        return windows.with_previous(df, ["key"], ["id"], "previous").withColumn(
            "task", task
        )

    monkeypatch.setattr(spreading, "TASK_ROWS", 200)
    df = spark.range(4000).withColumn("key", F.when(F.col("id") < 2000, F.col("id")))
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        counts = Counter(
            row.task
            for row in apply_skew_aware_windows(
                df, "key", tag_task, max_group_rows=50
            ).collect()
        )
    assert counts.total() == 4000 and max(counts.values()) < 400


def test_row_numbering_avoids_single_partition(shuffled):
    numbered_df, count = number_rows(shuffled, [F.desc("key"), "position"], "place")

    sorted_rows = sorted(
        shuffled.collect(),
        key=lambda row: (row.key is None, -(row.key or 0), row.position),
    )
    assert_rows_equal(
        numbered_df,
        [(*row, row_number) for row_number, row in enumerate(sorted_rows, start=1)],
    )
    assert count == len(sorted_rows)
    assert "SinglePartition" not in final_plan(numbered_df)


def test_lookup_against_aggregate_uses_skew_join(spark):
    df = spark.range(0, 30_000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id"))
    )
    with settings(spark, FORCE_SKEW_JOIN_SETTINGS):
        joined_df = lookup(df, df.groupBy("key").count(), "key")
        assert Counter(row["count"] for row in joined_df.collect()) == {
            1: 20_000,
            10_000: 10_000,
        }
    assert "skew=true" in final_plan(joined_df)


def test_block_join_matches_regular_join_and_distributes_hot_key(spark):
    left = spark.range(40).select(
        F.lit(1).alias("key"), F.lit(300).alias("size"), F.col("id").alias("guest")
    )
    right = from_records(
        spark,
        [(1, 300, i) for i in range(300)] + [(2, 1, 0)],
        "key int, size int, host long",
    )

    joined_df = join_in_blocks(left, right, "key", "host", block_size=10)

    assert_rows_equal(
        joined_df,
        [(1, left_id, right_id) for left_id in range(40) for right_id in range(300)],
    )
    assert joined_df.select(F.spark_partition_id()).distinct().count() > 4


def test_full_outer_join_keeps_unmatched_rows_from_both_sides(spark):
    left = from_records(spark, [(1, "a"), (2, None)], "key long, left string")
    right = from_records(spark, [(2, 0.5), (3, 1.5)], "key long, right double")
    assert_rows_equal(
        full_outer_join("key", left, right),
        [(1, "a", None), (2, None, 0.5), (3, None, 1.5)],
    )


@pytest.mark.parametrize(("direction", "sign"), [("before", -1), ("after", 1)])
@pytest.mark.parametrize("within_days", [0, 7])
def test_nearest_day_join_matches_brute_force(spark, direction, sign, within_days):
    days = [date(1969, 11, 1) + timedelta(days=offset) for offset in range(120)]
    events = {
        (key, day) for key in (1, 2) for day in random.Random(key).sample(days, 15)
    }
    probes = [(key, day) for key in (1, 1, 2, 3) for day in [None, *days]]

    def find_nearest_day(key, day):
        candidates = (
            [day + timedelta(days=sign * offset) for offset in range(within_days + 1)]
            if day
            else []
        )
        return next(
            (candidate for candidate in candidates if (key, candidate) in events), None
        )

    joined_df = join_nearest_day(
        from_records(spark, probes, "key long, day date"),
        from_records(spark, events, "key long, event_day date"),
        keys=["key"],
        day="day",
        event_day="event_day",
        direction=direction,
        within_days=within_days,
    )
    assert_rows_equal(
        joined_df, [(key, day, find_nearest_day(key, day)) for key, day in probes]
    )


@pytest.mark.parametrize("links_per_task", [60, 1_000_000])
def test_connected_components_of_chains_stars_and_cycles(spark, links_per_task):
    ids = random.Random(6).sample(range(-(2**61), 2**61), 460)
    chain = ids[:300]
    star = sorted(ids[300:450], reverse=True)
    cycle = ids[450:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], node) for node in star],
        *zip(cycle, cycle[1:] + cycle[:1]),
        (0, 0),
    ]

    labels = connected_components(
        from_records(spark, edges + edges[:50], "a long, b long"), links_per_task
    )

    assert_rows_equal(
        labels,
        [
            (n, min(nodes))
            for nodes in (chain, star, cycle)
            for n in nodes
            if n != min(nodes)
        ],
    )


def test_weighted_quantiles_are_within_rank_error_tolerance(spark):
    rng = random.Random(8)
    probabilities = (0.01, 0.5, 0.99)
    rows = [
        ("big", rng.lognormvariate(weight, 1), weight)
        for weight in rng.choices([1, 1, 2, 7], k=60_000)
    ]
    rows += [(None, 1.0, 1), (None, 2.0, 500), (None, 3.0, 1), ("single", 4.0, 3)]

    df = from_records(spark, rows, "key string, value double, copies long")
    estimates = weighted_quantiles(
        df, "key", "value", "copies", probabilities
    ).collect()

    assert len(estimates) == 3 * len(probabilities)
    for key, probability, num_values, estimate in estimates:
        values = sorted(
            value
            for row_key, value, weight in rows
            if row_key == key
            for _ in range(weight)
        )
        min_rank = bisect.bisect_left(values, estimate) + 1
        max_rank = bisect.bisect_right(values, estimate)
        tolerance = 0.001 * len(values) + 1
        assert num_values == len(values)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= probability * len(values)
            <= max_rank + tolerance
        )


@pytest.mark.parametrize("heavy_first", [True, False])
def test_frequent_values_finds_heavy_hitters(spark, heavy_first):
    counts = {-1: 30_000, -2: 1_000, -3: 490, None: 700} | dict.fromkeys(
        range(68_510), 1
    )
    values = [(value,) for value, count in counts.items() for _ in range(count)]
    df = from_records(spark, values if heavy_first else values[::-1], "value long")

    heavy_hitters = frequent_values(df, "value", share=0.01).collect()

    assert {row.value for row in heavy_hitters} == {-1, -2}
    assert all(
        abs(row.estimate - counts[row.value]) <= 250 and row.total == 100_000
        for row in heavy_hitters
    )
    assert frequent_values(df.limit(0), "value", share=0.01).count() == 0
