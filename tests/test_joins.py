"""Tests for lookup joins, running totals and sampling across data sizes and under skew."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import desc, lit, spark_partition_id

from marginscope.operators.joins import Lookup, join_lookup, lookup_as_literals
from marginscope.operators.running import running_totals
from marginscope.operators.sampling import hash_sample
from tests.comparison import assert_rows, physical_plan, collect_sorted_rows

FACT_ROWS = [("a", 1), ("a", 1), ("a", 2), (None, 3), ("", 4), ("unlisted", 5)]
MATCHED_ROWS = [("a", 1, "A"), ("a", 1, "A"), ("a", 2, "A"), (None, 3, "none")]


@pytest.mark.parametrize(
    "how, expected",
    [
        ("inner", MATCHED_ROWS),
        ("left", [*MATCHED_ROWS, ("", 4, None), ("unlisted", 5, None)]),
        ("left_semi", FACT_ROWS[:4]),
        ("left_anti", FACT_ROWS[4:]),
    ],
)
def test_join_lookup_is_null_safe_and_does_not_duplicate_facts(
    frame, at_any_size, how, expected
):
    lookup_df = frame(
        "key string, label string", [("a", "A"), (None, "none"), ("unused", "U")]
    )
    assert_rows(
        join_lookup(frame("key string, n int", FACT_ROWS), lookup_df, ["key"], how),
        expected,
    )


def test_lookup_is_broadcast_only_within_threshold(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    small = Lookup(spark.range(100).selectExpr("id", "'x' AS remark"), ["id"])
    large = Lookup(
        spark.range(100).selectExpr("id", "repeat('x', 2000) AS remark"), ["id"]
    )
    assert small.broadcasts and not large.broadcasts
    assert "Exchange hashpartitioning" not in physical_plan(
        small.onto(spark.range(10**9))
    )


def test_narrow_lookup_broadcast_size_stays_near_threshold(spark, configure):
    limit = 16 * 2**20
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": limit,
            "spark.sql.adaptive.enabled": False,
        }
    )
    assert not Lookup(spark.range(145_000), ["id"]).broadcasts
    joined = Lookup(spark.range(135_000), ["id"]).onto(spark.range(10), "left_semi")
    assert len(joined.collect()) == 10
    node = joined._jdf.queryExecution().executedPlan()
    while node.nodeName() != "BroadcastExchange":
        node = node.children().last()
    assert limit / 2 < node.metrics().apply("dataSize").value() < 2 * limit


def test_lookup_as_literals_avoids_join(spark, frame):
    lookup_df = frame(
        "key string, label string", [("a", "A"), (None, "none"), ("unused", "U")]
    )
    labelled = lookup_as_literals(
        frame("key string, n int", FACT_ROWS), lookup_df, ["key"]
    )
    assert_rows(labelled, [*MATCHED_ROWS, ("", 4, None), ("unlisted", 5, None)])
    assert "Join" not in physical_plan(labelled)
    with pytest.raises(ValueError, match="use a Lookup"):
        join_lookup(spark.range(3), lookup_df, [])


def test_duplicate_hot_key_rows_are_spread_across_partitions(
    spark, as_if_large, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    facts = spark.range(0, 120_000, numPartitions=64).selectExpr(
        "if(id % 2 = 0, -1, id) AS key"
    )
    joined = join_lookup(facts, facts.distinct().withColumn("label", lit("x")), ["key"])
    partition_sizes = [
        row["count"] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 120_000
    assert max(partition_sizes) < 0.25 * 120_000


def test_running_totals_accumulate_across_partitions(frame):
    rng = random.Random(4)
    group_sizes = {"hot": 500, None: 120, "pair": 2, "one": 1}
    rows, expected = [], []
    for key, size in group_sizes.items():
        amounts = [rng.randint(-9, 9) for _ in range(size)]
        levels = [rng.choice([None, rng.randrange(i + 1)]) for i in range(size)]
        running_max = accumulate(
            levels, lambda acc, x: x if acc is None else max(acc, x or 0)
        )
        group = [
            (key, i, amount, level)
            for i, (amount, level) in enumerate(zip(amounts, levels))
        ]
        rows += group
        expected += [
            (*row, total, peak)
            for row, total, peak in zip(group, accumulate(amounts), running_max)
        ]
    rng.shuffle(rows)
    df = frame("key string, position int, amount int, level int", rows)
    actual = running_totals(
        df, ["key"], ["position"], {"total": "amount"}, {"peak": "level"}
    )
    assert_rows(actual, expected)


def test_global_running_total_avoids_single_partition(spark):
    ones = spark.range(1000).withColumn("one", lit(1))
    ranked = running_totals(ones, [], [desc("id")], {"rank": "one"})
    assert "SinglePartition" not in physical_plan(ranked)
    assert_rows(ranked, [(i, 1, 1000 - i) for i in range(1000)])


def test_hash_sample_is_bounded_and_independent_of_partitioning(spark):
    sample = collect_sorted_rows(
        hash_sample(spark.range(0, 50_000, numPartitions=2), 300)
    )
    assert len(sample) == 300
    assert_rows(hash_sample(spark.range(49_999, -1, -1, numPartitions=7), 300), sample)
    assert hash_sample(spark.range(5), 300).count() == 5
