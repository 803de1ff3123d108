import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sensorframe.llm import jaccard, queries
from sensorframe.llm.components import connected_components
from sensorframe.llm.prefix_filter import SetIndex, compute_prefix_masks
from tests.llm.corpus import TEXTS_SCHEMA, load_rows, generate_text, table, split_words


def shingles(text, width):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def reference_similar_pairs(texts, width, min_percent):
    sets = {doc_id: shingles(text, width) for doc_id, text in sorted(texts.items())}
    candidates = (
        (a, b)
        for a, b in itertools.combinations(sets, 2)
        if not sets[a].isdisjoint(sets[b])
    )
    counts = {
        (a, b): (len(sets[a] & sets[b]), len(sets[a] | sets[b])) for a, b in candidates
    }
    return {
        pair: overlap / union
        for pair, (overlap, union) in counts.items()
        if 100 * overlap >= min_percent * union
    }


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}


def expected_clusters(texts, width, min_percent):
    components = reference_connected_components(
        texts, reference_similar_pairs(texts, width, min_percent)
    )
    return sorted(
        (doc_id, len(shingles(text, width)), components[doc_id])
        for doc_id, text in texts.items()
    )


@pytest.fixture
def tangled(monkeypatch):
    """Build a corpus of near-duplicates around the threshold, chained edits and a shared passage, with small blocks."""
    monkeypatch.setattr("sensorframe.llm.shingle_sets.BLOCK_WEIGHT", 24 * 1024)
    rng = random.Random(6)

    def mutate(text, n_edits):
        words = text.split()
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = generate_text(rng.random(), 1)
        return " ".join(words)

    texts = [mutate(generate_text("tight", 200), rng.randint(0, 1)) for _ in range(90)]
    texts += [mutate(generate_text("loose", 70), rng.randint(1, 3)) for _ in range(90)]
    texts += itertools.accumulate(
        range(40), lambda text, _: mutate(text, 1), initial=generate_text("chain", 60)
    )
    texts += [
        f"{generate_text('passage', 60)} {generate_text(n, rng.randint(2, 30))}"
        for n in range(50)
    ]
    texts += [generate_text(n, rng.randint(0, 40)) for n in range(100, 130)]
    rng.shuffle(texts)
    return dict(enumerate(texts))


def test_clusters_match_brute_force_reference(spark, tangled):
    actual = jaccard.cluster_documents(table(spark, tangled.items()), 4, 80).collect()
    assert sorted(map(tuple, actual)) == expected_clusters(tangled, 4, 80)


def test_finds_all_similar_pairs_between_distinct_shingle_sets(spark, tangled):
    first_ids = {}
    canonical_ids = {
        doc_id: first_ids.setdefault(frozenset(shingles(text, 5)), doc_id)
        for doc_id, text in tangled.items()
    }
    pairs = reference_similar_pairs(tangled, 5, 80).items()
    expected = [
        (a, b, similarity)
        for (a, b), similarity in pairs
        if canonical_ids[a] == a and canonical_ids[b] in (a, b)
    ]
    assert (
        sorted(
            map(tuple, jaccard.similar_pairs(table(spark, tangled.items())).collect())
        )
        == expected
    )


def test_extra_token_orderings_prune_candidates_without_losing_matches():
    rng = np.random.default_rng(7)
    sets = [rng.choice(400, 40, replace=False) for _ in range(200)]
    sets.append(np.append(sets[0][:38], [1000, 1001]))
    counts = Counter(np.concatenate(sets))
    prefix_masks = [
        compute_prefix_masks(
            tokens, np.array([counts[token] for token in tokens]), 40, 85
        )
        for tokens in sets
    ]

    def find_candidates(masks):
        index = SetIndex(
            pa.table({"n_shingles": [40] * 201, "tokens": sets, "marks": masks}), 85
        )
        return [index.candidates(row, np.arange(201) > row) for row in range(201)]

    with_all_orderings = find_candidates(prefix_masks)
    with_first_ordering = find_candidates([7 * (mask & 1) for mask in prefix_masks])
    assert (
        200 in with_all_orderings[0]
        and sum(map(len, with_all_orderings)) < sum(map(len, with_first_ordering)) / 3
    )


def test_clustering_handles_edge_case_documents(spark):
    base_text = " ".join(f"w{n}" for n in range(20))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two Words"),
        (5, "\ttwo\x0bwords "),
        (6, "É"),
        (7, "é"),
        (None, "é"),
    ]
    rows += [
        (8, base_text),
        (9, f"{base_text} a b c"),
        (10, f"x y z q {base_text}"),
        (10, f"x y z q {base_text}"),
    ]
    rows += [
        (11, generate_text(1, 150_000)),
        (12, generate_text(1, 149_000)),
        (13, "two words"),
        (13, "é"),
    ]
    docs = table(
        spark,
        [(*row, "e", "c") for row in rows],
        f"{TEXTS_SCHEMA}, edition string, component_id string",
    )
    actual = jaccard.cluster_documents(docs, 4, 85).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert {
        row.doc_id: row.component_id for row in actual if row.doc_id != row.component_id
    } == {5: 4, 7: 4, 9: 8, 12: 11, 13: 4}
    assert {
        row.doc_id: row.n_shingles for row in actual if row.doc_id in (1, 3, 5, 9)
    } == {1: 0, 3: 0, 5: 1, 9: 20}


def test_connected_components_converges_over_multiple_iterations(spark):
    rng = random.Random(8)
    edges = (
        [(n, n + 1) for n in range(120)]
        + [(999, n) for n in range(200, 320)]
        + [(999, 200)] * 30
    )
    edges += [(rng.randint(400, 600), rng.randint(601, 700)) for _ in range(100)]
    actual = connected_components(
        table(spark, [*edges, (5000, 5000), (1, None)], "x bigint, y bigint"),
        links_per_slice=100,
    )
    assert dict(actual.collect()) == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_cluster_similar_documents_matches_reference(spark, study_dir):
    texts = {row["doc_id"]: row["text"] for row in load_rows(study_dir, "documents")}
    actual = queries.cluster_similar_documents(spark, study_dir).collect()
    assert sorted(map(tuple, actual)) == expected_clusters(texts, 4, 85)
