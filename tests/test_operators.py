"""Tests comparing the distributed operators with brute-force Python implementations."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id, timestamp_micros

from lapwing.operators import pairs
from lapwing.operators.components import with_connected_component
from lapwing.operators.intervals import count_points_in_intervals, join_events
from lapwing.operators.ordered import (
    Ordered,
    aggregate_preceding,
    next_non_null,
    overall,
    previous_non_null,
    row_number,
)
from lapwing.operators.quantiles import percentile, value_counts, with_rank
from lapwing.operators.skew import GroupSizes, detect_skewed_groups, with_group_totals
from lapwing.settings import SKEW_THRESHOLD_ROWS, SMALL_INPUT_BYTES, TASK_ROWS
from tests.support.compare import collect_sorted_rows
from tests.support.sessions import create_session_with_conf


@pytest.fixture
def rng() -> random.Random:
    return random.Random(1)


@pytest.fixture
def spread(spark):
    """Return a session with AQE coalescing disabled, so small inputs stay in many partitions."""
    return create_session_with_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    )


@pytest.mark.parametrize("crowded", [False, True, "g <=> 1"])
def test_window_results_do_not_depend_on_skew_handling(spread, rng, crowded):
    groups = {
        group: [rng.choice([None] * 30 + [-3, 2, 9]) for _ in range(size)]
        for group, size in {1: 300, 2: 1, None: 60}.items()
    }
    expected = []
    for group, values in groups.items():
        for index, value in enumerate(values):
            preceding = [other for other in values[:index] if other is not None]
            following = [other for other in values[index + 1 :] if other is not None]
            group_max = max(
                (other for other in values if other is not None), default=None
            )
            sum_and_last = (
                (sum(preceding), preceding[-1]) if preceding else (None, None)
            )
            next_value = following[0] if following else None
            expected.append(
                (group, index, value, index + 1, *sum_and_last, next_value, group_max)
            )

    df = spread.createDataFrame(
        [row[:3] for row in expected], "g int, place int, v int"
    )
    ordered = Ordered(
        ["g"], ["place"], expr(crowded) if isinstance(crowded, str) else crowded
    )
    result = ordered.add(
        df,
        number=row_number(),
        total=aggregate_preceding(F.sum, "v"),
        last=previous_non_null("v"),
        next=next_non_null("v"),
        greatest=overall(F.max, "v"),
    )
    assert Counter(map(tuple, result.collect())) == Counter(expected)


def test_skewed_group_is_split_across_partitions(spread):
    df = spread.range(8000).withColumn("g", lit(1))
    numbered = (
        Ordered(["g"], ["id"]).add(df, number=row_number()).where("number = id + 1")
    )
    sizes = [
        row["count"] for row in numbered.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 8000
    assert max(sizes) < 1500


def test_sampling_detects_only_skewed_groups(spark):
    session = create_session_with_conf(
        spark, {SKEW_THRESHOLD_ROWS.name: 5000, SMALL_INPUT_BYTES.name: 0}
    )
    df = session.range(60_000).selectExpr(
        "IF(id % 3 = 0, 7, id % 100) AS a", "id % 3 AS b"
    )
    assert collect_sorted_rows(
        df.where(detect_skewed_groups(["a", "b"], df)).distinct()
    ) == [(7, 0)]
    assert detect_skewed_groups(["a", "b"], df.where("b > 0")) is False


def test_group_totals_treat_null_as_a_group(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), ("a", 4)], "g string, v int")
    totals = with_group_totals(df, ["g"], total=F.sum("v"))
    assert collect_sorted_rows(totals) == [(None, 1, 3), (None, 2, 3), ("a", 4, 4)]


def test_join_events_matches_brute_force_for_any_window_length(spark, rng):
    def sample_time() -> int:
        scale = 16 ** rng.randint(0, 11)
        return (
            rng.choice([0, 16**9, 1_716_728_400_000_000]) + rng.randint(-3, 3) * scale
        )

    events = [(rng.randint(1, 9), rng.choice("ab"), sample_time()) for _ in range(150)]
    events += [(1, "a", None)]
    windows = [
        (number, rng.randint(0, 9), sample_time(), sample_time())
        for number in range(3000)
    ]
    windows += [(-1, 1, None, 16**13), (-2, 1, -(16**13), None)]
    expected = {
        (number, kind)
        for number, key, start, end in windows
        for event_key, kind, event_time in events
        if key == event_key
        and None not in (start, event_time, end)
        and start <= event_time < end
    }

    joined = join_events(
        spark.createDataFrame(
            windows, "number int, key int, s bigint, e bigint"
        ).withColumns(
            {"window_start": timestamp_micros("s"), "window_end": timestamp_micros("e")}
        ),
        spark.createDataFrame(events, "key int, kind string, at bigint").withColumn(
            "date", timestamp_micros("at")
        ),
        "key",
        "kind",
    )
    actual = set(collect_sorted_rows(joined, "number", "kind"))
    assert {pair for pair in actual if pair[1]} == expected
    assert {number for number, _ in actual} == {window[0] for window in windows}


def test_join_events_fan_out_is_bounded_for_dense_events(spark):
    events = spark.sql(
        "SELECT 1 key, 'a' kind, timestamp_millis(id) date FROM range(50000)"
    )
    window = spark.sql(
        "SELECT 1 key, timestamp_millis(7) window_start, timestamp_millis(49000) window_end"
    )
    assert (
        1
        <= join_events(window, events, "key", "kind").where("kind = 'a'").count()
        <= 16
    )


@pytest.mark.parametrize("crowded", [False, True])
def test_points_are_counted_in_half_open_intervals(spread, rng, crowded):
    values = [None, *range(12)]
    intervals = [
        (group, start, end) for group in (1, 2, 3) for start in values for end in values
    ]
    points = [(rng.choice([1, 1, 2, 4]), rng.choice(values)) for _ in range(25)]
    expected = []
    for group, start, end in intervals:
        candidates = [
            pos for key, pos in points if key == group and None not in (start, pos, end)
        ]
        matches = [pos for pos in candidates if start <= pos < end]
        expected.append((group, start, end, len(matches), min(matches, default=None)))

    counts = count_points_in_intervals(
        spread.createDataFrame(intervals, "g int, start int, end int"),
        spread.createDataFrame(points, "g int, at int"),
        ["g"],
        crowded,
    )
    assert Counter(map(tuple, counts.collect())) == Counter(expected)


def test_percentiles_use_linear_interpolation(spark, rng):
    groups = {
        size: [rng.randint(-9, 9) for _ in range(size)]
        for size in (1, 2, 3, 10, 11, 200)
    }
    rows = [
        (size, Decimal(value)) for size, values in groups.items() for value in values
    ]
    df = spark.createDataFrame([*rows, (1, None)], "g int, v decimal(10,3)")
    counts = value_counts(df, ["g"], "v")
    percents = [0, 10, 50, 90, 100]
    result = (
        counts.groupBy("g")
        .agg(*(percentile("v", percent) for percent in percents))
        .collect()
    )
    assert len(result) == len(groups)
    for size, *actual in result:
        assert list(map(float, actual)) == pytest.approx(
            np.percentile(groups[size], percents)
        )


@pytest.mark.parametrize("crowded", [False, True, "v <=> 1"])
def test_value_counts_do_not_depend_on_task_sizes(spark, rng, crowded):
    session = create_session_with_conf(spark, {TASK_ROWS.name: 20})
    rows = [
        (rng.choice([None, 1, 2]), rng.choice([None, 1, 1, 1, 2, 3]))
        for _ in range(200)
    ]
    df = session.createDataFrame(rows, "g int, v int")
    sizes = GroupSizes(
        expr(crowded) if isinstance(crowded, str) else crowded, len(rows)
    )
    counts = value_counts(df, ["g"], "v", sizes, total=F.sum("v"))
    assert collect_sorted_rows(counts) == collect_sorted_rows(
        value_counts(df, ["g"], "v", total=F.sum("v"))
    )


def test_ties_share_a_rank(spark):
    df = spark.createDataFrame(
        [(None, 5), (None, 5), (None, 7), (1, 9)], "g int, v int"
    )
    ranked = with_rank(df, ["g"], "v", "rank")
    assert collect_sorted_rows(ranked, "v", "rank") == [(5, 1), (5, 1), (7, 3), (9, 1)]


def test_connected_components_merge_across_arrow_batches(spark, rng):
    session = create_session_with_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 25}
    )
    chain = rng.sample(range(1000), 1000)
    star = list(range(-300, 0))
    edges = [*zip(chain, chain[1:]), *((node, star[0]) for node in star), (5000, 5000)]
    labelled = with_connected_component(
        session.createDataFrame(zip([*chain, *star, 5000, 5001]), "node bigint"),
        "node",
        session.createDataFrame(edges, "source bigint, target bigint"),
    )
    components = defaultdict(set)
    for row in labelled.collect():
        components[row.component].add(row.node)
    assert sorted(components.values(), key=min) == [
        set(star),
        set(chain),
        {5000},
        {5001},
    ]


def test_tiling_generates_each_pair_exactly_once(spark, monkeypatch):
    monkeypatch.setattr(pairs, "TILE_SIDE", 7)
    groups = {1: range(40), 2: range(2), 3: range(1)}
    rows = [(group, member) for group, members in groups.items() for member in members]
    actual = pairs.generate_group_pairs(
        spark.createDataFrame(rows, "g int, m int"), ["g"], "m"
    )
    assert collect_sorted_rows(actual.selectExpr("g", "a.m AS a", "b.m AS b")) == [
        (group, *pair)
        for group, members in groups.items()
        for pair in combinations(members, 2)
    ]


def test_partners_are_counted_once_across_overlapping_large_and_small_groups(
    spark, rng
):
    groups = [range(60), range(40, 90), range(85, 110), range(40, 90), [500]]
    groups += [rng.sample(range(140), rng.choice([2, 3, 16, 17])) for _ in range(20)]
    partners = defaultdict(set)
    for members in groups:
        for member in members:
            partners[member].update(members)
    rows = [
        (key, member, len(members))
        for key, members in enumerate(groups)
        for member in members
    ]
    counts = pairs.count_partners(
        spark.createDataFrame(rows, "group int, member int, size int")
    )
    assert dict(counts.collect()) == {
        member: len(peers) - 1 for member, peers in partners.items()
    }
