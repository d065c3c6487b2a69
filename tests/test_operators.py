"""Test the generic operators against brute-force results, using cluster-like query plans."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from earmark.operators import ranges as range_operators
from earmark.operators.graphs import ancestors, connected_components, aggregate_to_root
from earmark.operators.joins import lookup_join
from earmark.operators.range_totals import DistinctCount, range_totals
from earmark.operators.ranges import (
    range_join,
    split_overlapping_ranges,
    prefilter_events,
)
from earmark.operators.running import running_totals
from earmark.operators.versions import get_latest_records
from earmark.sources.scratch import materialize


def day(offset: int) -> date:
    return date(2024, 1, 1) + timedelta(days=offset)


def create_materialized_df(spark, rows, schema):
    return materialize(spark.createDataFrame(rows, schema), "test-input")


def contains(start, end, event_date) -> bool:
    return None not in (start, end, event_date) and start <= event_date <= end


@pytest.fixture(scope="module")
def timeline(cluster_like):
    """Build ranges (some reversed, open-ended or duplicated) and events whose items recur months apart."""
    rng = Random(5)
    keys = ["hot"] * 6 + ["a", "b", None]
    intervals = []
    for _ in range(150):
        start = rng.randrange(200)
        intervals.append(
            (
                rng.choice(keys),
                day(start),
                day(start + rng.choice([-2, 0, 1, 9, 70, 30_000])),
            )
        )
    intervals += [*intervals[:5], ("a", day(3), None), ("unsold", day(0), day(99))]
    ranges = [(range_id, *interval) for range_id, interval in enumerate(intervals)]
    events = [
        (
            rng.choice(keys),
            day(rng.randrange(-9, 220)),
            rng.randrange(60),
            rng.choice([1, 5, -2, None]),
        )
        for _ in range(600)
    ] + [("hot", None, 1, 7), ("hot", day(50), None, 7)]
    return (
        ranges,
        events,
        create_materialized_df(
            cluster_like, ranges, "id int, key string, start_date date, end_date date"
        ),
        create_materialized_df(
            cluster_like, events, "key string, day date, item int, amount int"
        ),
    )


@pytest.mark.parametrize(
    "max_joined", [0, 32, 1000], ids=["all crowded", "one crowded", "none crowded"]
)
@pytest.mark.parametrize(
    "distinct",
    [None, DistinctCount("item", "n"), DistinctCount("item", "n", unless="is_return")],
)
def test_range_totals(timeline, monkeypatch, max_joined, distinct):
    monkeypatch.setattr(
        "earmark.operators.range_totals.MAX_JOINED_FOR_SUMS", max_joined
    )
    monkeypatch.setattr(
        "earmark.operators.range_totals.MAX_JOINED_FOR_COUNTS", max_joined
    )
    ranges, events, ranges_df, events_df = timeline
    expected = []
    for range_id, key, start, end in ranges:
        in_range = [
            event[1:]
            for event in events
            if key and event[0] == key and contains(start, end, event[1])
        ]
        items = {item for _, item, _ in in_range} - {None}
        returned_items = {item for _, item, amount in in_range if amount == -2}
        counts = (
            [len(items - returned_items if distinct.unless else items)]
            if distinct
            else []
        )
        last_day = max((event_date for event_date, _, _ in in_range), default=None)
        expected.append(
            (
                range_id,
                key,
                start,
                end,
                sum(amount or 0 for _, _, amount in in_range),
                *counts,
                last_day,
            )
        )

    flagged_df = events_df.withColumn("is_return", F.col("amount") == -2)
    assert (
        sorted(
            range_totals(
                ranges_df, ["id"], flagged_df, ["key"], ["amount"], distinct
            ).collect()
        )
        == expected
    )


@pytest.mark.parametrize("horizon", [day(-50), day(100), day(400)])
def test_range_join_does_not_depend_on_the_horizon(timeline, horizon):
    ranges, events, ranges_df, events_df = timeline
    expected = Counter(
        (range_id, event_date, item)
        for range_id, key, start, end in ranges
        for event_key, event_date, item, _ in events
        if key is not None and key == event_key and contains(start, end, event_date)
    )
    joined_df = range_join(events_df, ranges_df, ["key"], horizon)
    assert (
        Counter((row.id, row.day, row.item) for row in joined_df.collect()) == expected
    )


@pytest.mark.parametrize("limit", [10, 1000])
def test_prefilter_events_keeps_all_matches_and_broadcasts_only_within_limit(
    timeline, monkeypatch, limit
):
    ranges, events, ranges_df, events_df = timeline
    monkeypatch.setattr(range_operators, "MAX_BROADCAST_REACH", limit)
    filtered_df = prefilter_events(events_df, ranges_df, ["key"])
    matches = Counter(
        e
        for e in events
        if any(
            key == e[0] and contains(start, end, e[1]) for _, key, start, end in ranges
        )
    )
    assert matches <= Counter(map(tuple, filtered_df.collect())) < Counter(events)
    assert (
        "BroadcastExchange"
        in filtered_df._jdf.queryExecution().executedPlan().toString()
    ) == (len(ranges) <= limit)


@pytest.mark.parametrize("merge_equal", [False, True])
def test_split_overlapping_ranges(spark, merge_equal):
    intervals = [(0, 9, 5), (10, 19, 5), (15, 15, 0), (30, 31, 1)]
    rows = [("k", day(start), day(end), held) for start, end, held in intervals]
    ranges_df = spark.createDataFrame(
        rows, "key string, start_date date, end_date date, held int"
    )
    adjacent_segments = (
        [(0, 14, 1, 5, 5)] if merge_equal else [(0, 9, 1, 5, 5), (10, 14, 1, 5, 10)]
    )
    expected = [
        *adjacent_segments,
        (15, 15, 2, 5, 10),
        (16, 19, 1, 5, 10),
        (30, 31, 1, 1, 11),
    ]
    assert sorted(
        split_overlapping_ranges(ranges_df, ["key"], ["held"], merge_equal).collect()
    ) == [("k", day(start), day(end), *totals) for start, end, *totals in expected]


@pytest.mark.parametrize("group", [["key"], []])
def test_running_totals_accumulate_across_partitions(cluster_like, group):
    rng = Random(6)
    rows = [
        (
            rng.choice(["hot", "hot", None, None, f"k{n % 20}"]),
            n,
            rng.choice([3, -1, None]),
        )
        for n in range(900)
    ]
    expected, sums, counts = {}, Counter(), Counter()
    for key, number, amount in reversed(rows):
        key = key if group else None
        sums[key] += amount or 0
        counts[key] += 1
        expected[number] = (sums[key], counts[key])
    input_df = create_materialized_df(
        cluster_like, rows, "key string, number int, amount int"
    )
    result_df = running_totals(
        input_df, group, [F.desc("number")], so_far=F.col("amount"), position=F.lit(1)
    )
    assert {
        row.number: (row.so_far, row.position) for row in result_df.collect()
    } == expected


def test_lookup_join_enables_skew_optimization_unlike_plain_join(skew_sensitive):
    skewed_df = skew_sensitive.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 500) key", "hash(id) value"
    )
    lookup_df = (
        skew_sensitive.range(500).groupBy(F.expr("id % 500").alias("key")).count()
    )

    def run_aggregation(joined_df):
        totals_df = joined_df.groupBy("key").agg(F.sum(F.col("value") * F.col("count")))
        return (
            sorted(totals_df.collect()),
            "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString(),
        )

    expected, used_skew_join = run_aggregation(skewed_df.join(lookup_df, "key", "left"))
    assert not used_skew_join
    assert run_aggregation(lookup_join(skewed_df, lookup_df, "key")) == (expected, True)


def test_get_latest_records_breaks_ties_on_all_columns(spark):
    rows = [
        ("k", "z", "z", 1),
        ("k", None, "y", 2),
        ("k", "a", None, 2),
        ("k", "a", None, 2),
    ]
    versions_df = spark.createDataFrame(
        rows, "key string, a string, b string, loaded int"
    )
    assert get_latest_records(
        versions_df, ["key"], "loaded", first=F.min("loaded")
    ).collect() == [("k", "a", None, 2, 1)]


def test_ancestors_handles_long_chains_cycles_and_missing_parents(spark):
    parents = {n: n + 1 for n in range(20)} | {20: 15, 30: 30, 31: 30, 40: 99, 41: None}
    expected = []
    for node in parents:
        path = [node]
        while parents.get(path[-1]) not in (None, *path):
            path.append(parents[path[-1]])
        expected += [
            (node, ancestor, distance) for distance, ancestor in enumerate(path)
        ]
    assert sorted(
        ancestors(
            create_materialized_df(spark, list(parents.items()), "node int, parent int")
        ).collect()
    ) == sorted(expected)


def test_aggregate_to_root_preserves_path_order(spark):
    rng, rows, paths = Random(7), [], {None: ""}
    for node in range(60):
        parent = None if node % 30 == 0 else node - rng.randint(1, min(2, node % 30))
        rows.append((node, parent, f"{node} "))
        paths[node] = f"{node} {paths[parent]}"
    forest_df = create_materialized_df(spark, rows, "node int, parent int, path string")
    aggregated_df = aggregate_to_root(
        forest_df, "node", "parent", {"path": F.concat("path", "above_path")}
    )
    assert sorted(aggregated_df.collect()) == [
        (node, parent, paths[node]) for node, parent, _ in rows
    ]


def test_connected_components(spark):
    path = list(pairwise(range(150)))
    star = [(200, n) for n in range(201, 260)]
    cycle = [(700, 701), (701, 700)]
    edges = [*path, *star, *cycle, (900, 900), (901, None)]
    members = defaultdict(set)
    for node, component in connected_components(
        create_materialized_df(spark, edges, "a int, b int")
    ).collect():
        members[component].add(node)
    assert sorted(members.values(), key=min) == [
        set(range(150)),
        set(range(200, 260)),
        {700, 701},
    ]
    assert all(component in nodes for component, nodes in members.items())
