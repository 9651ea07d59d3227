import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    first,
    last,
    length,
    lit,
    sequence,
    sort_array,
    zeroifnull,
)

from clickloom.operators import edit_distance, joins, markov, shortest_paths
from clickloom.operators import percentiles as percentiles_module
from clickloom.operators.components import connected_components
from clickloom.operators.edit_distance import nearest_neighbors, similar_pairs
from clickloom.operators.iteration import create_iteration_session, moved
from clickloom.operators.joins import (
    HotKeys,
    split_by_bloom_filter,
    bloom_filtered_join,
    skew_join,
    with_group_totals,
)
from clickloom.operators.pagerank import pagerank
from clickloom.operators.percentiles import (
    overlapping_percentiles,
    percentiles,
    value_counts,
)
from clickloom.operators.shortest_paths import compute_shortest_paths
from clickloom.operators.timeline import (
    SLICE_COLUMN,
    Timeline,
    following,
    max_before,
    previous,
    sum_before,
)
from tests import brute_force
from tests.comparing import assert_rows_equal, to_sorted_tuples
from tests.rows import make_df


@pytest.fixture
def chance():
    return random.Random(7)


@pytest.fixture
def skewed(spark, chance):
    keys = ["hot"] * 10 + list("abcdefgh") + [None] * 3
    rows = [
        (chance.choice(keys), i // 4, i, chance.choice([None] * 9 + [1, 5, -2]))
        for i in range(400)
    ]
    return make_df(spark, "key string, at bigint, tie bigint, value bigint", rows)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, skewed, hot_keys, how):
    facts = make_df(
        spark, "key string, fact int", [("hot", 1), ("a", 2), (None, 3), ("unused", 4)]
    )
    assert HotKeys.find(skewed, ["key"])
    assert_rows_equal(
        skew_join(skewed, facts, ["key"], how), skewed.join(facts, "key", how)
    )


def test_group_totals_match_window_aggregation(skewed, hot_keys):
    expected = skewed.withColumn(
        "total", F.sum("value").over(Window.partitionBy("key"))
    )
    assert_rows_equal(
        with_group_totals(skewed, ["key"], total=F.sum("value")), expected
    )


def test_sliced_timeline_matches_window_functions(skewed, hot_keys):
    df = skewed.where("key IS NOT NULL")
    value = col("value")
    window = Window.partitionBy("key").orderBy("at", "tie")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = window.rowsBetween(1, Window.unboundedFollowing)
    cases = {
        "previous": (
            previous(value),
            last(value, ignorenulls=True).over(preceding_window),
        ),
        "following": (
            following(value),
            first(value, ignorenulls=True).over(following_window),
        ),
        "sum": (sum_before(value), zeroifnull(F.sum(value).over(preceding_window))),
        "max": (max_before(value), F.max(value).over(preceding_window)),
    }
    timeline = Timeline.of(df, ["key"], ["at", "tie"]).add(
        **{name: case[0] for name, case in cases.items()}
    )
    assert_rows_equal(
        timeline.rows.drop(SLICE_COLUMN),
        df.withColumns({name: case[1] for name, case in cases.items()}),
    )


def test_timeline_splits_hot_key_burst_into_small_slices(spark):
    df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, -1, id DIV 10) AS key", "if(id < 30, id * 1e12, id) AS at"
    )
    max_slice_rows = (
        Timeline.of(df, ["key"], ["at"])
        .rows.groupBy("key", SLICE_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_slice_rows < 200


def test_percentiles_are_exact_for_any_sign_and_magnitude(spark, chance, hot_keys):
    groups = {
        "spread": [
            chance.lognormvariate(0, 9) * chance.choice([-1, 1]) for _ in range(999)
        ],
        "one bin": [1 + chance.random() / 1e6 for _ in range(100)],
        "extremes": [-1.7e308, -5e-324, -0.0, 0.0, 5e-324, 1.7e308],
        "ties": [1.0] * 19 + [2.0],
        None: [3.0],
    }
    percents = [1, 33, 50, 95, 100]
    df = make_df(
        spark,
        "name string, value double",
        [(name, value) for name, values in groups.items() for value in values],
    )
    expected = [
        (
            name,
            len(values),
            *[sorted(values)[math.ceil(len(values) * p / 100) - 1] for p in percents],
        )
        for name, values in groups.items()
    ]
    actual = percentiles(value_counts(df, ["name"]), ["name"], percents).drop("mean")
    assert set(to_sorted_tuples(actual)) == set(expected)


def test_stable_rolling_percentile_does_not_skew_join_keys(spark, monkeypatch):
    recorded_joins = []
    original_join = percentiles_module.join_null_safe

    def recording_join(left, right, keys):
        recorded_joins.append((original_join(left, right, keys), keys))
        return recorded_joins[-1][0]

    monkeypatch.setattr(percentiles_module, "join_null_safe", recording_join)
    values = np.random.default_rng(0).lognormal(7, 0.5, (365, 400))
    df = make_df(
        spark,
        "day int, value double",
        [(day, value) for day in range(365) for value in values[day]],
    )
    actual = overlapping_percentiles(
        value_counts(df, ["day"]), [], sequence("day", col("day") + 27), [75]
    )
    windows = [
        np.sort(values[max(end - 27, 0) : end + 1], axis=None)
        for end in range(365 + 27)
    ]
    expected = [
        (end, float(window[len(window) * 3 // 4 - 1]))
        for end, window in enumerate(windows)
    ]
    assert_rows_equal(actual.select("group", "p75"), expected, tolerance=0)

    joined_df, join_keys = recorded_joins[-1]
    max_key_rows, total_rows = (
        joined_df.groupBy(*join_keys)
        .count()
        .agg(F.max("count"), F.sum("count"))
        .first()
    )
    assert max_key_rows < 0.01 * total_rows
    assert joined_df.where("group NOT BETWEEN day AND day + 27").isEmpty()


def test_connected_components_of_long_chain_star_and_pair(spark, chance, hot_keys):
    chain = chance.sample([f"c{i}" for i in range(300)], 300)
    leaves = [f"l{i}" for i in range(200)]
    edges = [
        *pairwise(chain),
        *[("hub", leaf) for leaf in leaves],
        ("x", "y"),
        ("y", "x"),
        ("x", "x"),
    ]
    components = connected_components(
        make_df(spark, "node string, neighbour string", edges)
    )
    members = components.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert_rows_equal(
        members.select("nodes"),
        [(sorted(chain),), (sorted(["hub", *leaves]),), (["x", "y"],)],
    )
    assert members.where("NOT array_contains(nodes, component)").isEmpty()


def test_shortest_paths_reach_any_depth_and_terminate_on_cycles(spark, monkeypatch):
    monkeypatch.setattr(shortest_paths, "_MAX_UNION_PARTS", 4)
    ring = [f"{i:02}" for i in range(61)]
    edges = make_df(
        spark,
        "source string, target string",
        [*pairwise([*ring, ring[0]]), ("island", ring[3])],
    )
    paths = compute_shortest_paths(
        edges, make_df(spark, "node string", [(ring[0],)] * 2)
    )
    assert_rows_equal(
        paths,
        [
            (node, depth, ring[depth - 1] if depth else None)
            for depth, node in enumerate(ring)
        ],
    )


def test_pagerank_handles_dangling_node(spark):
    weights = {
        ("a", "b"): 3,
        ("a", "c"): 1,
        ("b", "a"): 1,
        ("b", "c"): 1,
        ("outside", "a"): 5,
    }
    edges = make_df(
        spark,
        "source string, target string, weight bigint",
        [(*edge, n) for edge, n in weights.items()],
    )
    assert_rows_equal(pagerank(edges), brute_force.pagerank(weights), tolerance=1e-7)


def test_iteration_session_has_isolated_config(spark):
    original_conf = spark.conf.getAll
    iteration_session = create_iteration_session(spark, 10)
    assert spark.conf.getAll == original_conf
    overrides = {
        key: value
        for key, value in iteration_session.conf.getAll.items()
        if original_conf.get(key) != value
    }
    assert overrides == {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "1",
    }
    counts = moved(spark.range(9), iteration_session).groupBy(col("id") % 3).count()
    assert counts.rdd.getNumPartitions() == 1
    assert moved(counts, spark).sparkSession is spark


@pytest.mark.parametrize("max_distance", [1, 2])
def test_similar_pairs_match_brute_force_after_repeated_bucket_splits(
    spark, chance, monkeypatch, max_distance
):
    monkeypatch.setattr(edit_distance, "MAX_PAIRS_PER_BUCKET", 20)

    def generate_texts() -> set[str]:
        return {
            chance.choice(["", "/p/"])
            + "".join(chance.choices("ab/é🧦", k=chance.randrange(7)))
            for _ in range(300)
        }

    probes = generate_texts()
    candidates = generate_texts()
    distances = [
        (a, b, brute_force.levenshtein(a, b, max_distance))
        for a in probes
        for b in candidates
    ]
    input_dfs = [
        make_df(spark, "text string", [(text,) for text in texts])
        for texts in (probes, candidates)
    ]
    assert_rows_equal(
        similar_pairs(*input_dfs, max_distance),
        [row for row in distances if row[2] <= max_distance],
    )

    ranked = sorted(
        ((distance, -len(b), b, a) for a, b, distance in distances if distance),
        reverse=True,
    )
    nearest = {
        a: (a, rank, b, distance)
        for distance, rank, b, a in ranked
        if distance <= max_distance
    }
    actual = nearest_neighbors(
        input_dfs[0], input_dfs[1].withColumn("rank", -length("text")), max_distance
    )
    assert_rows_equal(actual, list(nearest.values()))


def test_long_common_prefix_and_suffix_need_only_one_bucket_split(
    spark, chance, monkeypatch
):
    cut_calls, original_cut = [], edit_distance._cut
    monkeypatch.setattr(
        edit_distance,
        "_cut",
        lambda *args: cut_calls.append(args) or original_cut(*args),
    )
    codes = ["".join(chance.choices("abcdefghijklmnop", k=12)) for _ in range(300)]
    pairs = [
        tuple(f"{'/a' * 500}{text}{'🧦' * 300}" for text in (code[:4] + code[5:], code))
        for code in codes
    ]
    input_dfs = [
        make_df(spark, "text string", [(text,) for text in texts])
        for texts in zip(*pairs)
    ]
    assert_rows_equal(similar_pairs(*input_dfs, 2), [(*pair, 1) for pair in pairs])
    assert len(cut_calls) == 1


@pytest.mark.parametrize("busy_states", [1, 4, 200])
def test_removal_effects_are_independent_of_busy_states_setting(
    spark, chance, monkeypatch, busy_states
):
    monkeypatch.setattr(markov, "BUSY_STATES", busy_states)
    monkeypatch.setattr(markov, "MIN_STEPS_PER_TASK", 20)
    transitions = Counter(
        pairwise([markov.START, "x", "y", "x", "x", "a", "y", markov.WON])
    )
    for _ in range(2000):
        states = chance.choices(
            "abcdefxy", weights=[40, 30, 20, 1, 1, 1, 1, 1], k=chance.randrange(1, 5)
        )
        transitions.update(
            pairwise(
                [
                    markov.START,
                    *states,
                    markov.WON if "b" in states[-2:] else markov.LOST,
                ]
            )
        )
    df = make_df(
        spark,
        "source string, target string, steps bigint",
        [(*edge, n) for edge, n in transitions.items()],
    )
    expected = brute_force.removal_effects(transitions, markov.START, markov.WON)
    assert np.ptp(list(expected.values())) > 0.5
    assert_rows_equal(markov.removal_effects(df), list(expected.items()))


PATH_GENERATORS = {
    "short cycles": lambda states, chance: [
        chance.choices(states, k=19) for _ in range(len(states) * 2 // 3)
    ],
    "long cycles": lambda states, chance: [
        chance.choices(states, k=len(states) * 4) for _ in range(2)
    ],
    "a ring": lambda states, chance: [states * 5, states[:70]],
    "rare states at hubs": lambda states, chance: [
        [*chance.choices(states[:5], k=2), state, states[0]] for state in states
    ],
}


@pytest.mark.parametrize(
    ("shape", "state_count", "busy_states"),
    [
        ("short cycles", 1_500, markov.BUSY_STATES),
        *[(shape, 400, 32) for shape in PATH_GENERATORS],
    ],
)
def test_removal_effects_for_many_states_match_dense_solution_without_emitting_state_pairs(
    spark, chance, monkeypatch, shape, state_count, busy_states
):
    monkeypatch.setattr(markov, "BUSY_STATES", busy_states)
    monkeypatch.setattr(markov, "MIN_STEPS_PER_TASK", 200)
    transitions = Counter()
    for i, path in enumerate(
        PATH_GENERATORS[shape]([f"m{i}" for i in range(state_count)], chance)
    ):
        transitions.update(
            pairwise([markov.START, *path, markov.LOST if i % 2 else markov.WON])
        )
    states = sorted({source for source, _ in transitions} - {markov.START})
    state_index = {
        state: i
        for i, state in enumerate([markov.START, *states, markov.WON, markov.LOST])
    }
    counts = np.zeros((len(states) + 1, len(state_index)))
    for (source, target), count in transitions.items():
        counts[state_index[source], state_index[target]] = count
    transition_probs = counts / counts.sum(axis=1, keepdims=True)
    fundamental_matrix = np.linalg.inv(np.eye(len(counts)) - transition_probs[:, :-2])
    conversion_probs = fundamental_matrix @ transition_probs[:, -2]
    expected = (
        fundamental_matrix[0]
        / fundamental_matrix.diagonal()
        * conversion_probs
        / conversion_probs[0]
    )

    df = make_df(
        spark,
        "source string, target string, steps bigint",
        [(*edge, n) for edge, n in transitions.items()],
    )
    assert_rows_equal(
        markov.removal_effects(df), list(zip(states, expected[1:].tolist()))
    )
    assert markov._compute_removal_terms(
        df.withColumn("task", lit(0)).toArrow(), tasks=50
    ).num_rows == len(states)


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_bloom_filtered_join_is_exact_with_saturated_filter(
    spark, hot_keys, monkeypatch, how, key_type
):
    monkeypatch.setattr(joins, "SCREEN_WORDS", 2)
    left_df = make_df(
        spark, "key bigint", [(key,) for key in [*range(200), *[None, 3, 4] * 5]]
    )
    right_df = make_df(
        spark, f"key {key_type}", [(key,) for key in [*range(0, 200, 3), None]]
    )
    assert_rows_equal(
        bloom_filtered_join(left_df, right_df, 1, ["key"], how),
        left_df.join(right_df, "key", how),
    )


def test_bloom_filter_accepts_members_with_nulls_and_rejects_non_members(spark):
    ddl = "name string, id bigint"
    members = [("a", 1), (None, 2), (None, None)]
    non_members = [("a", 2), ("b", None)]
    candidate_df, unmatched_df = split_by_bloom_filter(
        make_df(spark, ddl, members + non_members),
        make_df(spark, ddl, members),
        ["name", "id"],
    )
    assert_rows_equal(candidate_df, members)
    assert_rows_equal(unmatched_df, non_members)
