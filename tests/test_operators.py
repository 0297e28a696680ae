"""Tests comparing generic operators with brute-force results, with and without hot key splitting."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, spark_partition_id, when

from millrace.operators.graph import shortest_paths
from millrace.operators.joins import MAX_BROADCAST_SETTING, SideTable, lookup_join
from millrace.operators.keyed import first_per_key, last_per_key, top_per_key
from millrace.operators.running import (
    PRECEDING_ROWS,
    ENTIRE_PARTITION,
    Running,
    aggregate_as_of,
    with_running_aggregates,
    with_previous,
)
from millrace.operators.skew import MIN_HOT_ROWS_SETTING, plan_hot_key_splits
from millrace.session import session_settings
from tests.support import frame, physical_plan, rows

KEYED_SCHEMA = "key string, at int, value bigint"
NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(params=["whole", "split"])
def session(request, spark):
    with session_settings(
        spark, {MIN_HOT_ROWS_SETTING: "1"} if request.param == "split" else {}
    ):
        yield spark


@pytest.fixture(scope="module")
def keyed_rows():
    rng = random.Random(0)
    keys = ["hot"] * 6 + [None] * 3 + [""]
    return [
        (rng.choice([*keys, *(f"k{rng.randrange(90)}" for _ in range(6))]), ts, value)
        for ts in rng.sample(range(-300, 300), 600)
        for value in [rng.choice([None, *range(-3, 6)])]
    ]


@pytest.fixture(scope="module")
def crowded(spark):
    """Return a skewed DataFrame of 300,000 rows, a third of which share one key and timestamp."""
    is_hot = col("id") % 3 == 0
    key = when(is_hot, -1).otherwise(col("id") % 5000)
    return spark.range(300_000).select("id", key.alias("key"), (key * 2).alias("at"))


def group_by_key(records):
    groups = defaultdict(list)
    for row in sorted(records, key=lambda row: row[1]):
        groups[row[0]].append(row)
    return groups


def largest_task_share(df):
    partition_sizes = [
        n for _, n in df.groupBy(spark_partition_id()).agg(count("n")).collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_running_aggregates(session, keyed_rows):
    result = with_running_aggregates(
        frame(session, KEYED_SCHEMA, *keyed_rows),
        ["key"],
        ["at"],
        place=Running.count(),
        total=Running.sum("value"),
        lowest=Running.min("value"),
        highest_before=Running.max("value", PRECEDING_ROWS),
        key_total=Running.sum("value", ENTIRE_PARTITION),
    )

    def aggregate(agg_func, records):
        values = [value for _, _, value in records if value is not None]
        return agg_func(values) if values else None

    assert Counter(rows(result)) == Counter(
        (*row, n, aggregate(sum, group[:n]), aggregate(min, group[:n]))
        + (aggregate(max, group[: n - 1]), aggregate(sum, group))
        for group in group_by_key(keyed_rows).values()
        for n, row in enumerate(group, 1)
    )


def test_previous_value_may_be_null(session, keyed_rows):
    result = with_previous(
        frame(session, KEYED_SCHEMA, *keyed_rows), ["key"], ["at"], "value", "before"
    )
    assert Counter(rows(result)) == Counter(
        (*row, group[n - 1][2] if n else None)
        for group in group_by_key(keyed_rows).values()
        for n, row in enumerate(group)
    )


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(values=st.lists(st.integers(-9, 9), max_size=40), partitions=st.integers(1, 5))
def test_running_sum_is_independent_of_partitioning(
    hostile_session, values, partitions
):
    records = [("only", ts, value) for ts, value in enumerate(values)]
    repartitioned_df = frame(hostile_session, KEYED_SCHEMA, *records).repartition(
        partitions, "value"
    )
    result = with_running_aggregates(
        repartitioned_df, ["key"], ["at"], total=Running.sum("value")
    )
    assert rows(result, "at", "total") == list(enumerate(accumulate(values)))


def test_aggregate_as_of_includes_facts_at_or_before_probe_time(session, keyed_rows):
    facts = [(key, ts // 10, value) for key, ts, value in keyed_rows]
    probes = [
        (key, ts, probe_id)
        for probe_id, (key, ts, _) in enumerate([*facts, ("none", 0, 0)])
    ]
    result = aggregate_as_of(
        frame(session, "key string, at int, probe int", *probes),
        frame(session, KEYED_SCHEMA, *facts),
        ["key"],
        "at",
        best=Running.max("value"),
    )

    def max_as_of(key, ts):
        values = (
            value for k, t, value in facts if k == key and t <= ts and value is not None
        )
        return max(values, default=None)

    assert rows(result, "probe", "best") == [
        (probe_id, max_as_of(k, ts)) for k, ts, probe_id in probes
    ]


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_join_matches_plain_join(hostile_session, keyed_rows, how):
    facts_df = frame(hostile_session, KEYED_SCHEMA, *keyed_rows)
    lookup_df = frame(
        hostile_session, "key string, x int", ("hot", 1), ("k1", 2), (None, 3), ("z", 4)
    )
    assert rows(lookup_join(facts_df, lookup_df, ["key"], ["at"], how)) == rows(
        facts_df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("width", [10, 1000])
def test_side_table_is_broadcast_only_below_size_threshold(
    hostile_session, keyed_rows, width
):
    hostile_session.conf.set(MAX_BROADCAST_SETTING, 1000)
    facts_df = frame(hostile_session, KEYED_SCHEMA, *keyed_rows)
    lookup_df = frame(
        hostile_session, "key string, x string", ("hot", "x" * width), ("k1", None)
    )
    joined_df = SideTable.of(lookup_df, ["key"]).join(facts_df, spread_by=["at"])
    assert ("Exchange hashpartitioning" in physical_plan(joined_df)) == (width == 1000)
    assert rows(joined_df) == rows(facts_df.join(lookup_df, "key", "left"))


def test_only_hot_keys_are_split(crowded):
    splits = plan_hot_key_splits(crowded, ["key"], ["at", "id"])
    assert len(splits["_key_hash"].unique()) == 1
    assert 30 <= splits.num_rows <= 60
    assert plan_hot_key_splits(crowded, ["id"]).num_rows == 0


def test_window_distributes_hot_key_across_partitions(spark, crowded):
    with session_settings(spark, NO_AQE_OR_BROADCAST_CONF):
        numbered_df = with_running_aggregates(
            crowded, ["key"], ["at", "id"], n=Running.count()
        )
        assert largest_task_share(numbered_df) < 0.2
        assert numbered_df.filter("key = -1 AND n != id / 3 + 1").isEmpty()


def test_window_shuffles_once_and_plan_stays_small_with_many_partitions(spark, crowded):
    cluster_conf = {
        "spark.sql.shuffle.partitions": "20000",
        MIN_HOT_ROWS_SETTING: "100",
    }
    with session_settings(spark, cluster_conf):
        plan = physical_plan(
            with_running_aggregates(crowded, ["key"], ["at", "id"], n=Running.count())
        )
    main_plan, _ = plan.split("BroadcastExchange")
    assert main_plan.count("Exchange") == 1
    assert plan.count("element_at") <= 2 * (20_000).bit_length()


def test_join_distributes_hot_key_across_partitions(spark, crowded):
    lookup_df = spark.range(-1, 5000).select(
        col("id").alias("key"), col("id").alias("n")
    )
    with session_settings(spark, NO_AQE_OR_BROADCAST_CONF):
        assert (
            largest_task_share(lookup_join(crowded, lookup_df, ["key"], ["id"])) < 0.2
        )


def test_first_and_last_per_key_return_full_rows(spark, keyed_rows):
    df = frame(spark, KEYED_SCHEMA, *keyed_rows)
    groups = group_by_key(keyed_rows).values()
    first_df = first_per_key(df, ["key"], ["at"], n=count("*"))
    assert set(rows(first_df)) == {(*group[0], len(group)) for group in groups}
    assert set(rows(last_per_key(df, ["key"], ["at"]))) == {
        group[-1] for group in groups
    }


def test_top_per_key_applies_limit_before_shuffle(crowded):
    plan = physical_plan(top_per_key(crowded, ["key"], ["id"], 2))
    assert plan.index("Exchange") < plan.index("2, Partial")


def test_shortest_paths_handles_chains_cycles_and_shortcuts(spark):
    edges = ["ab", "ab", "bc", "cd", "db", "ac", "de", "ff"]
    result = shortest_paths(
        frame(spark, "source string, target string", *map(tuple, edges))
    )
    pairs_by_hops = {
        1: "ab ac bc cd db de ff",
        2: "ad bd cb ce dc",
        3: "ae bb be cc dd",
    }
    assert rows(result) == sorted(
        (*pair, hops) for hops, pairs in pairs_by_hops.items() for pair in pairs.split()
    )
