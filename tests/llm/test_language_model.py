from collections import Counter
from dataclasses import replace
from math import log10
from random import Random

import numpy as np
import pytest

from skytally.llm.gru import END, Network
from skytally.llm.language_model import (
    TrainingConfig,
    fit_language_model,
    score_documents,
)
from tests.llm.support import EDGE_CASE_DOCS, documents, sort_rows
from tests.support import values


@pytest.fixture
def network() -> Network:
    untrained = Network.untrained(np.ones((3, 3)), hidden=4)
    return replace(
        untrained,
        parameters=np.random.default_rng(0).normal(0, 0.7, len(untrained.parameters)),
    )


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    token_ids = rng.integers(9, size=(7, 5))
    state = rng.normal(0, 0.3, (4, 5))

    def compute_loss(delta: np.ndarray) -> float:
        perturbed = replace(network, parameters=network.parameters + delta)
        return perturbed.gradient(token_ids[:-1], token_ids[1:], state)[0]

    steps = np.eye(len(network.parameters)) * 1e-6
    estimates = [(compute_loss(step) - compute_loss(-step)) / 2e-6 for step in steps]
    assert network.gradient(token_ids[:-1], token_ids[1:], state)[1] == pytest.approx(
        estimates, abs=1e-7
    )


def test_factored_softmax_sums_to_one(network):
    state = np.full((4, 1), 0.4)
    losses = [
        network.gradient(np.array([[5]]), np.array([[target]]), state)[0]
        for target in range(9)
    ]
    assert np.exp(-np.array(losses)).sum() == pytest.approx(1)


@pytest.mark.parametrize("window", [1, 7, 500])
def test_document_score_is_independent_of_window_size_and_batching(network, window):
    rng = np.random.default_rng(2)
    docs = [
        np.append(rng.integers(1, 9, size=length), END) for length in (0, 200, 6, 13, 0)
    ]
    sequences = [doc[:, None] for doc in docs]
    initial_state = network.blank_state(1)
    expected = [
        -network.gradient(np.roll(seq, 1), seq, initial_state)[0] * len(seq)
        for seq in sequences
    ]
    offsets = np.cumsum([0, *map(len, docs)])
    assert network.log_likelihoods(
        np.concatenate(docs), offsets, window
    ) == pytest.approx(expected)


def test_edge_case_token_counts_match_brute_force(spark, without_broadcasts):
    def tokenize(text: str | None) -> list[bytes]:
        return [*(text or "").encode().lower().split(), b""]

    eval_rows = [*EDGE_CASE_DOCS, (7, "ÜNÏ Ünï unseen AND word7")]
    counts = Counter(token for _, text in EDGE_CASE_DOCS for token in tokenize(text))
    total = counts.total()
    expected = sort_rows(
        (
            doc_id,
            len(tokenize(text)),
            sum(token in counts for token in tokenize(text)),
            total,
            sum(
                log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokenize(text)
            ),
        )
        for doc_id, text in eval_rows
    )
    model = fit_language_model(
        documents(spark, EDGE_CASE_DOCS), TrainingConfig(common_words=100)
    )
    scores = score_documents(documents(spark, eval_rows), model)
    actual = values(scores, *scores.columns)
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4] for row in actual] == pytest.approx([row[4] for row in expected])
    assert all(-np.inf < row[5] < 0 for row in actual)
    assert (
        model.units.masses.sum() == total + len(counts) + len(model.units.endings) + 1
    )


def test_model_learns_word_order_and_is_independent_of_partitioning(spark):
    rng = Random(0)
    words = "red green blue cyan pink grey".split() * 9
    docs = documents(spark, ((n, " ".join(words[n % 6 :])) for n in range(300)))
    eval_docs = documents(
        spark, enumerate(map(" ".join, [words, rng.sample(words, len(words))]))
    )
    config = TrainingConfig(shard_tokens=6000)
    model, retrained = (
        fit_language_model(df, config) for df in (docs, docs.repartition(5))
    )
    assert np.array_equal(model.network.parameters, retrained.network.parameters)
    [(_, base_score, ordered_score), (_, _, shuffled_score)] = values(
        score_documents(eval_docs, model), "doc_id", "base_score", "score"
    )
    assert shuffled_score < base_score < 4 * ordered_score


def test_empty_training_set_yields_uniform_model(spark):
    model = fit_language_model(documents(spark, []))
    scores = score_documents(documents(spark, [(1, "two words")]), model)
    [row] = values(scores, *scores.columns)
    assert row == pytest.approx((1, 3, 0, 0, 0, 3 * log10(0.5)), abs=1e-3)
    assert score_documents(documents(spark, []), model).isEmpty()
