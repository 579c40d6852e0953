"""Test the code paths for groups too large for a single task, triggered here with low thresholds."""

import random
from collections import defaultdict
from functools import cache
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from batchgate.operators import dealing
from batchgate.operators.admission import CLAIMS_PER_TASK, find_rejected_batches
from batchgate.operators.components import EDGES_PER_TASK, with_component
from batchgate.operators.copies import (
    SMALL_BUCKET_SIZE,
    find_near_duplicate_experiments,
)
from batchgate.operators.joins import join_dimension, tiled_join
from batchgate.operators.profiles import profile_values
from batchgate.operators.ranking import with_rank
from batchgate.operators.reconcile import compare_names
from batchgate.operators.typos import VARIANT_COST, suggest_ids
from batchgate.queries import validation
from batchgate.queries.sql import load_statement
from batchgate.schema import SCHEMAS
from batchgate.session import session_settings
from batchgate.sources.tables import Tables
from tests.brute_force import VARIANTS, match_key
from tests.helpers import assert_same_rows, run_sql


def test_ranks_are_consecutive_across_partitions(spark):
    rows = [
        (group, -value)
        for group, size in {"a": 1, "hot": 500, "z": 30}.items()
        for value in range(size)
    ]
    ranked_df = with_rank(
        spark.createDataFrame(rows, "name string, value int"), ["name"], ["value"]
    )
    sizes = {group: 1 - value for group, value in rows}
    assert len(ranked_df.inputFiles()) > 2
    assert_same_rows(
        ranked_df,
        [(group, value, sizes[group] + value, sizes[group]) for group, value in rows],
    )


def test_medians_of_large_experiments_are_exact(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    profiles_df = profile_values(
        tables["experiments"], tables["de_results"], values_per_task=2
    )
    assert_same_rows(
        profiles_df, run_sql(odd_dir, load_statement("stored_value_profile"))
    )


@pytest.mark.parametrize(
    "query",
    [
        validation.result_violations,
        validation.quarantine_result_rows,
        validation.duplicate_pair_conflicts,
    ],
)
@pytest.mark.parametrize("huge_share", [0.5, 1])
def test_validation_of_huge_files_matches_sql(
    spark, odd_dir, monkeypatch, query, huge_share
):
    row_counts_df = (
        Tables(spark, odd_dir)["result_rows"].groupBy(*dealing.FILE_KEY).count()
    )
    sizes = sorted(size for *_, size in row_counts_df.collect())
    monkeypatch.setattr(
        dealing, "HUGE_FILE_ROWS", sizes[int(len(sizes) * (1 - huge_share))] - 1
    )
    assert_same_rows(
        query(spark, odd_dir), run_sql(odd_dir, load_statement(query.__name__))
    )


def test_dimension_join_allows_skew_join_optimization(spark):
    facts_df = spark.range(20_000, numPartitions=8).select(
        F.greatest(F.col("id"), F.lit(19_000)).alias("key"), "id"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, settings):
        joined_df = join_dimension(facts_df, facts_df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 20_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_tiled_join_matches_inner_join(spark):
    left, right = (
        spark.range(n).selectExpr("greatest(id, 30) AS key", f"id AS one_of_{n}")
        for n in (35, 40)
    )
    assert_same_rows(
        tiled_join(left, right, ["key"], tile_rows=4), left.join(right, "key")
    )


@pytest.mark.parametrize(("n_rows", "n_tasks"), [(100, 10), (200, 40)])
def test_tiled_join_partitions_scale_with_pair_count(spark, n_rows, n_tasks):
    left, right = (
        spark.range(n_rows).selectExpr("id div 1000 AS key", f"id AS {name}")
        for name in "ab"
    )
    sizes_df = (
        tiled_join(left, right, ["key"], tile_rows=1, pairs_per_task=1000)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert 0.8 * n_tasks <= sizes_df.count() <= n_tasks


@pytest.mark.parametrize("claims_per_task", [70, CLAIMS_PER_TASK])
def test_rejected_batches_match_sequential_processing(spark, claims_per_task):
    rng = random.Random(0)
    claims = [{f"link{n}", f"link{n + 1}"} for n in range(60)]
    for _ in range(60):
        claims.insert(
            rng.randrange(len(claims)),
            {rng.choice(["hot", "link7"]), *map(str, rng.sample(range(90), 2))},
        )
    claims.insert(50, {*map(str, range(90)), "link50"})

    accepted_ids, expected = set(), []
    for position, ids in enumerate(claims):
        if ids & accepted_ids:
            expected.append((-position,))
        else:
            accepted_ids |= ids
    rows = [
        (-position, position, name)
        for position, ids in enumerate(claims)
        for name in ids
    ]
    claims_df = spark.createDataFrame(
        rows, "batch_id bigint, turn int, experiment_id string"
    )
    assert_same_rows(find_rejected_batches(claims_df, claims_per_task), expected)


@pytest.mark.parametrize("edges_per_task", [20, EDGES_PER_TASK])
def test_connected_components_handle_long_chains_and_hot_keys(spark, edges_per_task):
    nodes = random.Random(0).sample(range(2**62, 2**62 + 1000), 1000)
    chain = nodes[:600]
    star = nodes[600:997]
    pair = nodes[997:999]
    singleton = nodes[999:]
    edges = [
        (node, f"link{n + offset}") for n, node in enumerate(chain) for offset in (0, 1)
    ]
    edges += [(node, "hot") for node in star] + [(node, "pair") for node in pair]

    df = spark.createDataFrame([(node,) for node in nodes], "node bigint")
    labelled_df = with_component(
        df,
        spark.createDataFrame(edges, "node bigint, key string"),
        "node",
        edges_per_task,
    )
    components_df = (
        labelled_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .drop("component")
    )
    assert_same_rows(
        components_df,
        [(sorted(component),) for component in (chain, star, pair, singleton)],
    )


@cache
def edit_distance(a, b):
    if not a or not b:
        return len(a + b)
    return min(
        edit_distance(a[1:], b) + 1,
        edit_distance(a, b[1:]) + 1,
        edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
    )


@pytest.mark.parametrize(
    ("few_candidates", "variant_cost"),
    [(0, 0), (0, VARIANT_COST), (1000, VARIANT_COST)],
)
def test_id_suggestions_match_brute_force(spark, few_candidates, variant_cost):
    rng = random.Random(0)
    alphabet = f"abcΔ{VARIANTS[1]}\N{DNA DOUBLE HELIX}"

    def add_typos(name):
        for _ in range(rng.randint(1, 5)):
            index = rng.randrange(len(name) + 1)
            name = (
                name[:index]
                + rng.choice(["", *alphabet[:2]])
                + name[index + rng.randrange(2) :]
            )
        return name or "x"

    prefixes = ["", "lab_heat_"]
    ids = sorted(
        {
            rng.choice(prefixes) + "".join(rng.choices(alphabet, k=rng.randint(1, 14)))
            for _ in range(70)
        }
    )
    stems = {add_typos(name) for name in ids * 2}
    candidates = [
        name for name in ids if match_key(name) not in set(map(match_key, stems))
    ]
    expected = []
    for name in stems:
        if match_key(name) not in set(map(match_key, ids)):
            distance, nearest = min(
                (edit_distance(match_key(name), match_key(other)), other)
                for other in candidates
            )
            expected.append(
                (1, name, nearest, distance) if distance <= 3 else (1, name, None, None)
            )
    assert {row[-1] for row in expected} == {1, 2, 3, None}

    names_df = compare_names(
        spark.createDataFrame(
            [(1, f"{name}.csv") for name in stems], "batch_id int, file_name string"
        ),
        spark.createDataFrame(
            [(1, name) for name in ids], "batch_id int, experiment_id string"
        ),
    )
    assert_same_rows(suggest_ids(names_df, few_candidates, variant_cost), expected)


@pytest.mark.parametrize("small_bucket", [1, SMALL_BUCKET_SIZE])
def test_near_duplicates_match_brute_force(spark, small_bucket):
    rng = random.Random(0)
    results = defaultdict(dict)
    for index in range(50):
        for gene in range(rng.choice([20, 24, 25])):
            results[f"e{index:02}"][f"g{gene}"] = (
                rng.random() if rng.random() < index / 250 else float(gene)
            )
    results |= {"zero": {"g1": 0.0}, "minus zero": {"g1": -0.0}}

    expected = []
    for a, b in combinations(sorted(results), 2):
        intersection = results[a].items() & results[b].items()
        union = results[a].items() | results[b].items()
        if len(intersection) / len(union) >= 0.8:
            expected.append((a, b, len(intersection), len(intersection) / len(union)))
    assert {0.8, 1.0} < {row[-1] for row in expected}

    rows = [
        (gene, name, value, None)
        for name, values in results.items()
        for gene, value in values.items()
    ]
    assert_same_rows(
        find_near_duplicate_experiments(
            spark.createDataFrame(rows, SCHEMAS["de_results"]), small_bucket
        ),
        expected,
    )
