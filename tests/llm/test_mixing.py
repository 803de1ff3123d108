import itertools
import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorframe.errors import SettingsError
from sensorframe.llm import queries
from sensorframe.llm.mixing import plan_mix
from sensorframe.llm.quotas import STEPS_PER_EPOCH, capped_targets, route_tokens
from tests.llm.corpus import table

MEMBERSHIP_SCHEMA = "doc_id bigint, sources array<string>, size bigint"
SOURCE_COMBINATIONS = [
    sources for n in (1, 2, 3) for sources in itertools.combinations("abc", n)
]


def plan(docs, weights, **options):
    return plan_mix(docs, F.col("sources"), F.col("size"), weights, **options)


def test_redistributes_excess_from_capped_sources():
    targets = capped_targets(
        {"a": 10, "b": 30, "c": 160, "d": 50}, {"a": 5, "b": 2, "c": 1}, 300, 2
    )
    assert targets == {"a": 20, "b": 60, "c": 220, "d": 0}


@given(
    st.dictionaries(
        st.sampled_from(SOURCE_COMBINATIONS), st.integers(0, 4), max_size=3
    ),
    st.fixed_dictionaries(dict.fromkeys("abc", st.integers(0, 7))),
)
def test_route_tokens_finds_min_cost_max_flow(pools, quotas):
    def objective(allocation):
        token_costs = (
            -(-STEPS_PER_EPOCH * token // pools[pool])
            for pool, n in zip(pools, allocation)
            for token in range(1, n + 1)
        )
        return sum(allocation), -sum(token_costs)

    def is_feasible(allocation):
        return all(
            sum(n for pool, n in zip(pools, allocation) if set(pool) <= set(sources))
            <= sum(quotas[source] for source in sources)
            for sources in SOURCE_COMBINATIONS
        )

    flow = route_tokens(pools, quotas, 2)
    assert all(n >= 0 for pool_flow in flow.values() for n in pool_flow.values())
    assert all(
        sum(pool_flow.get(source, 0) for pool_flow in flow.values()) <= quota
        for source, quota in quotas.items()
    )
    feasible_allocations = filter(
        is_feasible,
        itertools.product(*(range(2 * size + 1) for size in pools.values())),
    )
    assert objective([sum(flow[pool].values()) for pool in pools]) == max(
        map(objective, feasible_allocations)
    )


def test_assigns_shared_documents_to_avoid_oversampling(spark):
    memberships = [["web"]] * 200 + [["web", "code"]] * 100 + [["code"]] * 100
    docs = table(
        spark,
        [(n, sources, 10) for n, sources in enumerate(memberships)],
        MEMBERSHIP_SCHEMA,
    )
    mix = plan(docs, {"web": 1, "code": 1}).select(docs).collect()
    assert sorted((row.doc_id, row.picked_for) for row in mix) == [
        (n, "web" if n < 200 else "code") for n in range(400)
    ]


def test_sampling_depends_on_seed_not_partitioning(spark, configure):
    rng = random.Random(2)
    rows = [
        (n, rng.sample("abc", rng.randint(1, 2)), rng.randint(0, 30))
        for n in range(2000)
    ]

    def sample_mix(seed, n_partitions):
        configure("spark.sql.shuffle.partitions", str(n_partitions))
        docs = table(spark, rows, MEMBERSHIP_SCHEMA, n_partitions)
        mix_plan = plan(docs, {"a": 5, "b": 2, "c": 1}, budget_share=1.5, seed=seed)
        return mix_plan, sorted(
            mix_plan.select(docs)
            .select("doc_id", "copy_idx", "picked_for", "size")
            .collect()
        )

    mix_plan, baseline = sample_mix(1, 3)
    assert baseline == sample_mix(1, 17)[1] != sample_mix(2, 3)[1]
    assert max(row.copy_idx for row in baseline) == 1
    for quota in mix_plan.quotas.collect():
        assert quota.routed == round(quota.target)
        assert (
            abs(
                sum(row.size for row in baseline if row.picked_for == quota.source)
                - quota.routed
            )
            <= 3 * 30
        )


def test_handles_edge_cases_and_column_name_collisions(spark):
    rows = [
        (1, [None], 10),
        (2, None, 10),
        (3, [], 10),
        (4, ["a", "a"], 5),
        (4, ["a"], 5),
        (None, ["b"], 10),
    ]
    rows += [(5, ["a"], None), (6, ["unweighted"], 0)]
    docs = table(
        spark,
        [(*row, "p", "r", "c") for row in rows],
        f"{MEMBERSHIP_SCHEMA}, pattern string, ranges string, picks string",
    )
    mix = plan(docs, {None: 1, "a": 1, "b": 1}, budget_share=5).select(docs).collect()
    assert Counter(row.doc_id for row in mix) == {1: 2, 4: 4, 5: 2, None: 2}
    assert {(row.pattern, row.ranges, row.picks) for row in mix} == {("p", "r", "c")}
    with pytest.raises(SettingsError):
        plan(docs, {}, max_patterns=2)


def test_mix_sources_meets_targets_within_tolerance(spark, study_dir):
    actual = queries.mix_sources(spark, study_dir).collect()
    assert all(row.taken in (0, row.size, 2 * row.size) for row in actual)
    for source in {row.source for row in actual}:
        source_rows = [row for row in actual if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2 + 1
        )
    assert sum({row.source: row.target for row in actual}.values()) == pytest.approx(
        1.5 * sum(row.size for row in actual)
    )
