"""Test generic operators against brute force and check partition balance under key skew."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from cauris import settings
from cauris.errors import DataError
from cauris.operators import ordered
from cauris.operators.asof import asof_lookup
from cauris.operators.joins import lookup
from cauris.operators.latest import keep_first, keep_latest, latest_non_null_value
from cauris.operators.quantiles import exact_quantiles
from cauris.operators.reports import create_literal_table, with_share_of_total
from cauris.operators.skew import hot_key_predicate
from cauris.session import session_settings
from tests.helpers import assert_same_rows, get_physical_plan, collect_tuples


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 9,000 rows, a third of which are duplicates with key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 500 + 1)
    return spark.range(9_000, numPartitions=8).select(key.alias("key"))


def max_partition_share(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("as_if_large")
def test_only_keys_exceeding_partition_share_are_hot(lopsided):
    assert collect_tuples(
        lopsided.filter(hot_key_predicate(lopsided, ["key"])).distinct()
    ) == [(0,)]
    assert hot_key_predicate(lopsided.filter("key > 0"), ["key"]) is None
    assert hot_key_predicate(lopsided.limit(0), ["key"]) is None


def test_small_table_is_broadcast(spark, lopsided):
    plan = get_physical_plan(
        lookup(lopsided, create_literal_table(spark, [(0,)], "key bigint"), ["key"])
    )
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_broadcast_threshold_uses_uncompressed_size(spark, lopsided):
    large_df = spark.range(100).select(
        F.col("id").alias("key"), F.repeat(F.lit("x"), 500).alias("x")
    )
    conf = {
        settings.BROADCAST_BYTES_KEY: "20000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, conf):
        assert "Broadcast" not in get_physical_plan(lookup(lopsided, large_df, ["key"]))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, lopsided, how):
    lookup_df = create_literal_table(
        spark, [(0, "a"), (0, "b"), (2, "c"), (None, "d")], "key int, x string"
    )
    assert collect_tuples(lookup(lopsided, lookup_df, ["key"], how)) == collect_tuples(
        lopsided.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_spreads_duplicate_rows_across_partitions(spark, lopsided):
    lookup_df = spark.range(501).select(
        F.col("id").alias("key"), F.col("id").alias("x")
    )
    assert max_partition_share(lopsided.join(lookup_df, "key", "left")) > 1 / 3
    assert max_partition_share(lookup(lopsided, lookup_df, ["key"])) < 0.2


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "split",
    [
        pytest.param(lambda df: df, id="whole"),
        pytest.param(lambda df: ordered.split_by_span(df, "at", 37), id="by_span"),
        pytest.param(lambda df: ordered.split_evenly(df, ["key"], ["at"]), id="evenly"),
        pytest.param(
            lambda df: ordered.split_hot_groups(df, ["key"], ["at"]), id="hot"
        ),
    ],
)
def test_window_results_are_independent_of_block_splitting(spark, split):
    rng = random.Random(2)
    group_sizes = {"hot": 300, None: 90, "small": 5, "single": 1}
    data = [
        (key, ts, rng.randint(-9, 9))
        for key, size in group_sizes.items()
        for ts in sorted(rng.sample(range(-500, 500), size))
    ]
    expected = []
    for _, group in groupby(data, key=lambda row: row[0]):
        keys, times, values = zip(*group)
        window_values = (
            accumulate(values),
            accumulate(values, max),
            (None, *times),
            (*times[1:], None),
        )
        expected += zip(keys, times, *window_values)

    result_df = (
        split(
            create_literal_table(
                spark, rng.sample(data, len(data)), "key string, at int, v int"
            )
        )
        .transform(ordered.running_sums, ["key"], ["at"], total="v")
        .transform(ordered.running_max, ["key"], ["at"], peak="v")
        .transform(ordered.with_previous, ["key"], ["at"])
        .transform(ordered.with_next, ["key"], ["at"])
        .selectExpr(
            "key", "at", "total", "peak", "previous.at AS before", "next.at AS after"
        )
    )
    assert_same_rows(collect_tuples(result_df), expected)


@pytest.mark.usefixtures("as_if_large")
def test_only_hot_groups_are_split_into_blocks(lopsided):
    df = lopsided.withColumn("at", F.monotonically_increasing_id())
    block_sizes = Counter(
        collect_tuples(ordered.split_hot_groups(df, ["key"], ["at"]), ordered.BLOCK_COL)
    )
    assert block_sizes.pop((None,)) == 6_000
    assert sum(block_sizes.values()) == 3_000 and max(block_sizes.values()) < 600


@pytest.mark.parametrize("reach", [50, 10**6, 10**13])
def test_asof_join_matches_latest_entry_at_or_before_timestamp(spark, reach):
    rng = random.Random(3)
    times = [
        rng.randint(-limit, limit) for limit in [reach] * 40 + [reach // 10_000] * 200
    ]
    entries = sorted({(rng.choice("ab"), since) for since in times})
    probes = [(key, since + offset) for key, since in entries for offset in (-1, 0, 1)]
    probes += [
        ("a", 3 * reach),
        ("b", -3 * reach),
        ("unknown", 0),
        (None, 0),
        ("a", None),
    ]

    def find_latest_match(key, ts):
        candidates = (
            since for k, since in entries if k == key and ts is not None and since <= ts
        )
        return max(candidates, default=None)

    joined_df = asof_lookup(
        create_literal_table(spark, probes, "key string, at bigint"),
        create_literal_table(spark, entries, "key string, since bigint"),
        ["key"],
        at=F.col("at"),
        since=F.col("since"),
    )
    assert_same_rows(
        collect_tuples(joined_df),
        [(*probe, find_latest_match(*probe)) for probe in probes],
    )


def test_exact_quantiles_match_nearest_rank(spark):
    rng = random.Random(4)
    groups = {
        "wide": [rng.uniform(-1e6, 1e6) for _ in range(501)],
        "narrow": [1 + rng.random() * 1e-9 for _ in range(200)],
        "tied": [2.0] * 50 + [3.0] * 50,
        None: [7.0],
    }
    fractions = {f"p{percent}": Fraction(percent, 100) for percent in (0, 50, 99, 100)}
    data = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = create_literal_table(spark, data, "key string, v double")
    expected = [
        (
            key,
            *(
                sorted(values)[max(math.ceil(f * len(values)), 1) - 1]
                for f in fractions.values()
            ),
        )
        for key, values in groups.items()
    ]
    assert set(collect_tuples(exact_quantiles(df, ["key"], "v", **fractions))) == set(
        expected
    )


def test_deduplication_keeps_one_row_per_key(spark):
    data = [("a", 1, 10.0), ("a", 2, None), ("a", None, 30.0), ("b", 1, None)]
    df = create_literal_table(spark, data, "key string, year int, v double")
    assert collect_tuples(keep_latest(df, ["key"], ["year"])) == [
        ("a", 2, None),
        ("b", 1, None),
    ]
    assert collect_tuples(keep_first(df, ["key"], ["year"])) == [
        ("a", None, 30.0),
        ("b", 1, None),
    ]
    assert collect_tuples(latest_non_null_value(df, "key", "year", "v")) == [
        ("a", 1, 10.0)
    ]


@pytest.mark.parametrize("values", [[], [None], [0.0], [2.0, -2.0]])
def test_share_of_total_raises_on_zero_or_null_total(spark, values):
    with pytest.raises(DataError):
        with_share_of_total(
            create_literal_table(spark, [(v,) for v in values], "v double"),
            "v",
            "share",
        )
