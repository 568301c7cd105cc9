from itertools import combinations
from random import Random

import numpy as np
import pytest

from skytally.llm import near_dedup
from skytally.llm.contraction import connected_components
from skytally.llm.hyperminhash import estimate_jaccard, shingles, sketch
from skytally.llm.near_dedup import find_near_duplicates
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    documents,
    sort_rows,
    random_words,
)
from tests.support import make_df, values


def merged(n_nodes: int, edges: list[tuple[int, int]]) -> list[frozenset[int]]:
    """Return the connected component of each node in `range(n_nodes)`."""
    components = [frozenset([node]) for node in range(n_nodes)]
    for src, dst in edges:
        if src not in components[dst]:
            for node in (union := components[src] | components[dst]):
                components[node] = union
    return components


def brute_force(rows: list[tuple]) -> list[tuple]:
    tokenized = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))}
        for w in tokenized
    ]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and 175 * len(left & right) >= 75 * (len(left) + len(right))
    ]
    expected = []
    for (doc_id, _), doc_shingles, members in zip(
        rows, shingle_sets, merged(len(rows), edges)
    ):
        min_doc_id = min(
            (rows[n][0] for n in members if rows[n][0] is not None), default=None
        )
        expected.append((doc_id, len(doc_shingles), min_doc_id, doc_id == min_doc_id))
    return sort_rows(expected)


def replace_random_words(rng: Random, words: list[str], n_edits: int) -> list[str]:
    positions = rng.sample(range(len(words)), n_edits)
    return [
        random_words(rng, 1)[0] if n in positions else word
        for n, word in enumerate(words)
    ]


def test_transitive_duplicates_borderline_pairs_and_edge_cases_match_brute_force(
    spark, without_broadcasts
):
    rng = Random(0)
    source_words = random_words(rng, 400)
    base = random_words(rng, 120)
    texts = [source_words[start : start + 60] for start in range(0, 340, 4)]
    texts += [
        replace_random_words(rng, variant, 1)
        for variant in [base, replace_random_words(rng, base, 3)] * 15
    ]
    for length in (7, 34, 304):
        words = random_words(rng, length + (length - 4) // 3 + 1)
        texts += [words[:length], words[:-1]]
        texts += [words[::-1][:length], words[::-1]]
    rng.shuffle(texts)
    rows = [
        *EDGE_CASE_DOCS,
        (7, f"{LONG_TEXT} more"),
        *enumerate(map(" ".join, texts), 10),
    ]
    result_df = find_near_duplicates(documents(spark, rows))
    assert values(result_df, *result_df.columns) == brute_force(rows)


def test_large_clusters_match_brute_force_with_few_comparisons_per_document(
    spark, monkeypatch
):
    rng = Random(1)
    base = random_words(rng, 150)
    shared_prefix = random_words(rng, 100)
    texts = [
        base,
        *(replace_random_words(rng, base, rng.randint(1, 8)) for _ in range(400)),
    ]
    texts += [
        shared_prefix + random_words(rng, rng.randint(10, 60)) for _ in range(400)
    ]
    rows = list(enumerate(map(" ".join, texts)))
    pair_counts = []
    original_confirmed = near_dedup._confirmed

    def confirmed_spy(pairs, *tables):
        pair_counts.append(pairs.count())
        return original_confirmed(pairs, *tables)

    monkeypatch.setattr(near_dedup, "_confirmed", confirmed_spy)
    result_df = find_near_duplicates(documents(spark, rows))
    assert values(result_df, *result_df.columns) == brute_force(rows)
    assert sum(pair_counts) < 10 * len(rows)


def test_empty_input_has_no_components(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("size, shared", [(4, 3), (100, 50), (3000, 2700), (500, 0)])
def test_jaccard_estimate_is_unbiased_for_small_and_large_sets(spark, size, shared):
    def make_sketch(start: int) -> tuple:
        words = " ".join(map(str, range(start, start + size)))
        return size, sketch(shingles(words.encode(), 1), 7).tolist()

    pairs = [
        (make_sketch(n * 10_000), make_sketch(n * 10_000 + size - shared))
        for n in range(100)
    ]
    sketch_type = "struct<size: bigint, bands: array<bigint>>"
    pairs_df = spark.createDataFrame(pairs, f"one {sketch_type}, other {sketch_type}")
    estimates = pairs_df.select(estimate_jaccard("one", "other", 7)).collect()
    assert np.mean(estimates) == pytest.approx(shared / (2 * size - shared), abs=0.015)


@pytest.mark.parametrize("links_for_one_task", [40, 1000])
def test_finds_connected_components_of_path_and_star_graphs(spark, links_for_one_task):
    rng = Random(2)
    edges = [(n, n + 1) for n in range(99)] + [(100, n) for n in range(101, 200)]
    edges += [(n, rng.randrange(200, 300)) for n in range(200, 300)]
    edges_df = make_df(spark, "one bigint, other bigint", edges)
    labels = dict(
        values(
            connected_components(edges_df, links_for_one_task).rows, "node", "component"
        )
    )
    actual = [{n for n in labels if labels[n] == labels[node]} for node in range(300)]
    assert actual == merged(300, edges)
