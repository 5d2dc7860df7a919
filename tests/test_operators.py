"""Tests comparing the operators with brute-force implementations on data with skewed keys and nulls."""

import math
from collections import Counter, defaultdict
from itertools import pairwise, permutations
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetledger.operators.components import connected_components
from fleetledger.operators.cooccurrence import compute_cooccurrence
from fleetledger.operators.propagation import propagate
from fleetledger.operators.quantiles import nearest_rank_quantiles, percentiles
from fleetledger.operators.ranking import (
    top_per_group,
    with_descending_rank,
    with_rank_stats,
)
from fleetledger.operators.skew import (
    ROWS_PER_TASK_SETTING,
    lookup,
    build_key_filter,
    with_range_bucket,
)
from fleetledger.operators.timelines import Timelines
from fleetledger.operators.transport import solve_min_cost_transfers
from fleetledger.session import sql_settings
from tests.helpers import (
    LARGE_SCALE_SETTINGS,
    assert_rows_equal,
    with_read_counter,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def values(spark):
    """Return unevenly sized groups, including a null group, with ties and values of widely varying magnitude."""
    rng = Random(1)
    edge_values = [0.0, -0.0, 1e-12, -1e-12, 5.0, 5.0, 5.0, 1e200, -1e200]
    rows = [
        (
            rng.choice([None, None, "a", "b"]),
            number,
            rng.choice([*edge_values, *[rng.uniform(-50, 50)] * 9]),
        )
        for number in range(600)
    ]
    return spark.createDataFrame(
        [*rows, ("single", 600, 7.5)], "group string, number long, value double"
    )


class TestLookup:
    @pytest.fixture
    def facts(self, spark):
        """Return a fact table where a third of the rows share one key and another third have a null key."""
        key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
        return spark.range(0, 6000, numPartitions=40).select(key.alias("key"))

    @pytest.mark.parametrize("threshold", ["-1", "10MB"])
    def test_matches_null_safe_left_join(self, spark, facts, at_large_scale, threshold):
        names = {None: "none", 0: "zero", 4: "four", 5: "unused"}
        with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            joined = lookup(
                facts,
                spark.createDataFrame(list(names.items()), "key long, name string"),
                "key",
            )
            assert_rows_equal(
                joined, [(key, names.get(key)) for (key,) in collect_sorted_rows(facts)]
            )

    def test_distributes_skewed_keys_across_tasks_when_table_is_too_large_to_broadcast(
        self, spark, facts, at_large_scale
    ):
        with sql_settings(
            spark,
            {
                "spark.sql.adaptive.enabled": "false",
                "spark.sql.shuffle.partitions": "32",
            },
        ):
            joined = lookup(
                facts,
                spark.range(6000).select(
                    F.col("id").alias("key"), F.lit("x").alias("name")
                ),
                "key",
            )
            partition_sizes = Counter(
                collect_sorted_rows(joined.select(F.spark_partition_id()))
            )
        assert len(partition_sizes) == 32
        assert max(partition_sizes.values()) < 6000 / 8


@pytest.mark.parametrize("keys", [0, 1_000, 1_001])
def test_key_filter_scans_keys_once_and_ignores_nulls_and_duplicates(spark, keys):
    rows_read = spark.sparkContext.accumulator(0)
    keys_df = spark.createDataFrame(
        [(key,) for key in [None, *range(keys)] * 2], "key long"
    )
    table = spark.range(-1, 2_000).selectExpr("nullif(id, -1) AS key")
    assert_rows_equal(
        table.transform(build_key_filter(with_read_counter(keys_df, rows_read), "key")),
        [(key,) for key in range(keys)],
    )
    assert rows_read.value == keys_df.count()


def test_salted_key_filter_distributes_skewed_key_across_tasks(spark, at_large_scale):
    table = spark.range(0, 6000, numPartitions=40).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    with sql_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        filtered = table.transform(
            build_key_filter(spark.range(3000).toDF("key"), "key", salted=True)
        )
        actual = collect_sorted_rows(filtered.select("key", F.spark_partition_id()))
    assert [key for key, _ in actual] == [*[0] * 2000, *range(1, 3000, 3)]
    assert max(Counter(partition_id for _, partition_id in actual).values()) < 2000 / 3


def test_range_boundary_gets_its_own_bucket(spark):
    expected = [
        (-1e300, 0),
        (-0.0, 1),
        (0.0, 1),
        (1e-300, 2),
        (4.999, 2),
        (5.0, 3),
        (5.001, 4),
        (None, None),
    ]
    df = spark.createDataFrame([(value,) for value, _ in expected], "value double")
    assert (
        list(
            map(
                tuple,
                with_range_bucket(
                    df, "range", F.col("value"), [-0.0, 5.0, 5.0]
                ).collect(),
            )
        )
        == expected
    )


class TestTimelines:
    def test_time_slices_preserve_order_and_split_only_skewed_keys(
        self, spark, at_large_scale
    ):
        micros_per_hour = 3_600_000_000
        skewed_rows = [("busy", n * 7 * micros_per_hour) for n in range(-650, 650)] + [
            ("busy", n) for n in range(1, 1300)
        ]
        rows = [
            *skewed_rows,
            ("busy", 2**57),
            *(("quiet", n * 300 * micros_per_hour) for n in range(20)),
        ]
        events = spark.createDataFrame(rows, "key string, at long").withColumn(
            "at", F.timestamp_micros("at")
        )
        with sql_settings(spark, {"spark.sql.shuffle.partitions": "64"}):
            sliced = collect_sorted_rows(Timelines(events, "key", ["at"]).rows)
        slice_sizes = Counter((key, time_slice) for key, _, time_slice in sliced)

        assert all(a[2] <= b[2] for a, b in pairwise(sliced) if a[0] == b[0] == "busy")
        assert max(slice_sizes.values()) <= 30
        assert [size for (key, _), size in slice_sizes.items() if key == "quiet"] == [
            20
        ]

    @pytest.mark.parametrize(("redundant", "rows_left"), [(True, 401), (False, 600)])
    def test_frequent_duplicates_are_removed_only_when_marked_redundant(
        self, spark, at_large_scale, redundant, rows_left
    ):
        df = spark.range(600).selectExpr(
            "0 AS key", "timestamp_seconds(IF(id % 3 = 0, 0, id)) AS at"
        )
        assert (
            Timelines(df, "key", ["at"], copies_are_redundant=redundant).rows.count()
            == rows_left
        )

    @pytest.mark.parametrize("rows_per_task", ["25", "200", "1000000"])
    def test_running_aggregates_match_window_functions(
        self, spark, values, rows_per_task
    ):
        df = values.select(
            F.coalesce("group", F.lit("none")).alias("key"),
            F.timestamp_micros(F.floor(F.col("number") / 3)).alias("at"),
            "number",
            F.nullif(F.col("number") * 37 % 11 - 5, F.lit(2)).alias("x"),
        )
        with sql_settings(spark, {ROWS_PER_TASK_SETTING: rows_per_task}):
            timelines = Timelines(df, "key", ["at", "number"])
        ordered_window = Window.partitionBy("key").orderBy("at", "number")
        preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        for actual, expected_column in [
            (
                timelines.running_sums("x"),
                F.zeroifnull(F.sum("x").over(preceding_window)),
            ),
            (timelines.running_maxima("x"), F.max("x").over(preceding_window)),
            (
                timelines.with_previous(),
                F.lag(F.struct("at", "number")).over(ordered_window),
            ),
        ]:
            assert sorted(actual.drop("time_slice").collect()) == sorted(
                df.select("*", expected_column).collect()
            )


class TestRanking:
    def test_ranks_match_window_function(self, values, at_large_scale):
        expected_rank = F.rank().over(
            Window.partitionBy("group").orderBy(F.desc("value"))
        )
        assert_rows_equal(
            with_descending_rank(values, "rank", F.col("value"), ["group"]),
            values.withColumn("rank", expected_rank),
        )

    @pytest.mark.parametrize("step", [1.0, math.ulp(1.0)])
    def test_ties_get_equal_rank_stats_without_partition_skew(self, spark, step):
        amount = 1 + step * F.when(F.col("id") % 3 == 0, 3000).when(
            F.col("id") % 3 == 1, 3001
        ).otherwise(F.col("id"))
        df = spark.range(0, 6000, numPartitions=40).withColumn("amount", amount)
        descending_window = Window.orderBy(F.desc("amount"))
        cumulative_share = F.sum("amount").over(descending_window) / F.sum(
            "amount"
        ).over(Window.partitionBy())
        settings = {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
        }
        with sql_settings(spark, settings | {ROWS_PER_TASK_SETTING: "25"}):
            actual = (
                with_rank_stats(df, F.col("amount"))
                .withColumn("task", F.spark_partition_id())
                .toArrow()
            )
        assert_rows_equal(
            actual.drop("task"),
            df.select("*", F.rank().over(descending_window), cumulative_share),
        )
        assert max(Counter(actual["task"].to_pylist()).values()) < 6000 / 8

    def test_quantiles_match_numpy(self, values):
        groups = defaultdict(list)
        for group, _, value in collect_sorted_rows(values):
            groups[group].append(value)
        assert_rows_equal(
            percentiles(
                values,
                "value",
                ["group"],
                {"least": 0.0, "some": 0.23, "most": 0.81, "all": 1.0},
            ),
            [
                (group, len(xs), *np.quantile(xs, [0, 0.23, 0.81, 1]))
                for group, xs in groups.items()
            ],
        )
        assert_rows_equal(
            nearest_rank_quantiles(
                values, "value", ["group"], {"low": (1, 4), "high": (7, 8)}
            ),
            [
                (group, *np.quantile(xs, [1 / 4, 7 / 8], method="inverted_cdf"))
                for group, xs in groups.items()
            ],
        )

    def test_top_per_group_returns_all_rows_of_small_group(self, values):
        ranks = top_per_group(values, 2, ["group"], [F.desc("value"), "number"]).select(
            "group", "place"
        )
        assert_rows_equal(
            ranks,
            [(group, rank) for group in (None, "a", "b") for rank in (1, 2)]
            + [("single", 1)],
        )


@pytest.mark.parametrize(
    "settings", [{}, LARGE_SCALE_SETTINGS], ids=["one pass", "many passes"]
)
def test_connected_components_of_long_chain_star_and_cycle(spark, settings):
    chain = Random(2).sample(range(-1000, 1000), 2000)
    star = range(5000, 5400)
    cycle = [2**62, 7001, 7002, 2**62]
    pair = [8000, 8001, 8000]
    edges = [
        *pairwise(chain),
        *((5000, leaf) for leaf in star),
        *pairwise(cycle),
        *pairwise(pair),
    ]

    members = defaultdict(list)
    with sql_settings(spark, settings):
        for node, component in collect_sorted_rows(
            connected_components(spark.createDataFrame(edges, "a long, b long"))
        ):
            members[component].append(node)
    assert sorted(members.values()) == sorted(
        sorted(set(nodes)) for nodes in (chain, star, cycle, pair)
    )
    assert all(component in nodes for component, nodes in members.items())


@pytest.mark.parametrize("items", [6, 5000])
def test_cooccurrence_matches_self_join(spark, items):
    rng = Random(3)
    rows = [
        (owner, item, rng.uniform(0.5, 2))
        for owner in range(900)
        for item in rng.sample(range(items), 3)
    ]
    interactions = spark.createDataFrame(rows, "owner long, item long, weight double")
    pairs = interactions.join(
        interactions.toDF("owner", "other", "other_weight"), "owner"
    )
    assert_rows_equal(
        compute_cooccurrence(interactions, "owner", "item", F.col("weight")),
        pairs.groupBy("item", "other").agg(
            F.sum(F.col("weight") * F.col("other_weight"))
        ),
    )


def test_propagation_matches_repeated_matrix_multiplication(spark):
    weights = np.random.default_rng(4).random((4, 4)) / 2
    inflow = 0.25
    state = np.arange(4.0)
    edges = [(a, b, float(weights[a, b]), inflow) for a in range(4) for b in range(4)]
    result = propagate(
        spark.createDataFrame(
            edges, "source long, target long, weight double, inflow double"
        ),
        spark.createDataFrame(
            list(enumerate(state.tolist())), "node long, value double"
        ),
        steps=7,
    )
    for _ in range(7):
        state = state @ weights + 4 * inflow
    assert_rows_equal(result, enumerate(state))


def test_min_cost_transfers_match_brute_force_optimum(spark):
    rng, locations, min_distances = Random(5), [], {}
    for problem in map(str, range(25)):
        # All locations lie on the equator, where distance is proportional to the difference in longitude.
        longitudes = [float(rng.randrange(-80, 80, 10)) for _ in range(7)]
        sources, sinks = rng.choices(range(3), k=6), rng.choices(range(3, 7), k=6)
        surplus = {
            location: sources.count(location) - sinks.count(location)
            for location in range(7)
        }
        locations += [
            (problem, location, 0.0, longitudes[location], n * 10**12)
            for location, n in surplus.items()
            if n
        ]
        assignments = (zip(sources, order) for order in permutations(sinks))
        degrees = min(
            sum(abs(longitudes[a] - longitudes[b]) for a, b in pairs)
            for pairs in assignments
        )
        min_distances[problem] = 6371 * np.radians(degrees)

    schema = (
        "problem string, place long, latitude double, longitude double, surplus long"
    )
    transfers = solve_min_cost_transfers(spark.createDataFrame(locations, schema))
    assert_rows_equal(
        transfers.groupBy("problem").agg(F.expr("sum(quantity / 1e12 * distance_km)")),
        min_distances.items(),
    )
