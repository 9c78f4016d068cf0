"""Test the masked window model's gradients, probabilities, and accuracy on held-out texts."""

import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from hemifit.llm.pseudo_likelihood import (
    TrainingConfig,
    _sparse_adagrad_step,
    score_documents,
    train_model,
)
from hemifit.llm.window_network import WindowNetwork
from tests.llm.brute_force import (
    DOCUMENTS_SCHEMA,
    make_edge_case_documents,
    generate_text,
)

NETWORK = WindowNetwork(
    np.array([0, 1, 3, 7]), radius=2, embedding_size=3, hidden_size=4
)


def random_weights():
    return np.random.default_rng(0).normal(
        size=len(NETWORK.initial_weights(np.ones(7), 0))
    )


def test_probabilities_sum_to_one():
    scores = NETWORK.log_probabilities(
        random_weights(), np.tile([7, 2, 5, 0], (7, 1)), np.arange(7)[::-1]
    )
    assert np.exp(scores).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    weights = random_weights()
    windows = (rng.integers(8, size=(30, 4)), rng.integers(7, size=30))
    gradient = np.zeros_like(weights)
    NETWORK.log_probabilities(weights, *windows, gradient)
    differences = [
        sum(
            NETWORK.log_probabilities(weights + step, *windows)
            - NETWORK.log_probabilities(weights - step, *windows)
        )
        for step in 1e-6 * np.eye(len(weights))
    ]
    np.testing.assert_allclose(gradient, np.array(differences) / 2e-6, atol=1e-6)


def test_sparse_step_updates_only_active_rows_and_matches_dense_step():
    weights = random_weights()
    windows = (np.array([[7, 2, 2, 0], [0, 7, 5, 2]]), np.array([1, 2]))
    gradient = np.zeros_like(weights)
    updated_weights = weights.copy()
    updated_rows = {}
    NETWORK.log_probabilities(weights, *windows, gradient)

    def apply_update(layer, rows, row_gradients):
        matrix = getattr(NETWORK.layers(updated_weights), layer)
        updated_rows.setdefault(layer, []).extend(np.arange(len(matrix))[rows])
        matrix[rows] += row_gradients

    NETWORK.evaluate(NETWORK.layers(updated_weights), *windows, apply_update)
    assert (updated_rows["embeddings"], updated_rows["tokens"]) == (
        [0, 2, 5, 7],
        [1, 2],
    )
    np.testing.assert_array_equal(updated_weights, weights + gradient)


def test_scoring_does_not_materialize_all_class_scores_at_once():
    network = WindowNetwork(
        400 * np.arange(33), radius=2, embedding_size=4, hidden_size=4
    )
    weights = network.initial_weights(np.ones(network.edge_id), 0)
    rng = np.random.default_rng(0)
    contexts = rng.integers(network.edge_id, size=(8192, 4))
    targets = rng.integers(network.edge_id, size=8192)
    tracemalloc.start()
    try:
        scores = network.log_probabilities(weights, contexts, targets)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    np.testing.assert_allclose(scores, -math.log(network.edge_id), rtol=1e-5)
    assert peak_bytes < len(targets) * 400 * weights.itemsize / 4


@pytest.mark.parametrize("embedding_size", [3, 4])
def test_large_batch_matches_per_example_evaluation(embedding_size):
    network = WindowNetwork(
        np.array([0, 1, 700, 800, 1500, 2200, 2300]), 2, embedding_size, hidden_size=4
    )
    rng = np.random.default_rng(0)
    weights = rng.normal(size=len(network.initial_weights(np.ones(network.edge_id), 0)))
    # The third and last classes have no examples.
    contexts = rng.integers(50, size=(701, 4))
    targets = np.append(rng.choice(np.r_[1:700, 800:2200], 700), 0)
    batch_gradient, accumulated_gradient = np.zeros((2, len(weights)))
    batch_scores = network.log_probabilities(weights, contexts, targets, batch_gradient)
    example_scores = [
        network.log_probabilities(
            weights, contexts[[i]], targets[[i]], accumulated_gradient
        )
        for i in range(len(targets))
    ]
    np.testing.assert_allclose(batch_scores, np.concatenate(example_scores))
    np.testing.assert_allclose(batch_gradient, accumulated_gradient, atol=1e-9)
    step = 1e-6 * rng.normal(size=len(weights))
    score_plus, score_minus = (
        network.log_probabilities(weights + delta, contexts, targets).sum()
        for delta in (step, -step)
    )
    assert batch_gradient @ step == pytest.approx(
        (score_plus - score_minus) / 2, rel=1e-5
    )


@pytest.mark.parametrize(
    "rows", [slice(1, 4), np.array([0, 2, 7])], ids=["consecutive", "scattered"]
)
def test_sparse_adagrad_updates_only_selected_rows(rows):
    weights = random_weights()
    row_gradients = np.random.default_rng(1).normal(size=(3, 3))
    accumulator = np.ones_like(weights)
    gradient = np.zeros_like(weights)
    NETWORK.layers(gradient).embeddings[rows] = row_gradients
    _sparse_adagrad_step(
        NETWORK.layers(weights),
        NETWORK.layers(accumulator),
        0.1,
        "embeddings",
        rows,
        row_gradients,
    )
    np.testing.assert_array_equal(accumulator, 1 + gradient**2)
    np.testing.assert_array_equal(
        weights, random_weights() + gradient / np.sqrt(accumulator) * 0.1
    )


def generate_markov_text(seed, n_words=200):
    """Generate a list of words from a 30-word Markov chain with two possible successors per word."""
    rng = random.Random(seed)
    states = [rng.randrange(30)]
    while len(states) < n_words:
        states.append((7 * states[-1] + rng.choice([1, 4])) % 30)
    return [f"w{state}" for state in states]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, " ".join(generate_markov_text(n)), None) for n in range(600)
    ] + make_edge_case_documents()
    return train_model(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(3),
        TrainingConfig(vocabulary_size=40, batch_size=64),
    )


def test_held_out_texts_score_higher_than_shuffled_and_corrupted_texts(spark, model):
    held_out = [generate_markov_text(n) for n in range(1001, 1021)]
    shuffled = [random.Random(0).sample(words, len(words)) for words in held_out]
    corrupted = [[f"{word}###" for word in words] for words in held_out]
    rows = [
        (n, " ".join(words), None)
        for n, words in enumerate(held_out + shuffled + corrupted)
    ]
    scored_rows = score_documents(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), model
    ).collect()
    held_out_scores, *other_scores = np.reshape(
        [row.mean_log_probability for row in scored_rows], (3, -1)
    )
    # A single neighbour leaves two candidates, so exceeding 1/2 requires bidirectional context.
    assert held_out_scores.mean() > math.log(1 / 2)
    assert np.max(other_scores) < math.log(1 / 10)


def get_subword_ids(model, text):
    encoded = model.read(pa.array([text]))
    return tuple(encoded.ids[encoded.places].tolist())


def test_distinct_words_have_distinct_subword_encodings(model):
    texts = {
        *generate_text("unseen", 500).split(),
        *generate_text("shared", 70).split(),
        "x" * 4999,
        "x" * 5001,
        "😀",
        "😁",
    }
    texts |= {
        "abcdef",
        "abc def",
        "ab cdef",
        "defabc",
        "q",
        "q\x00",
        "\x00q",
        "q \x00",
        "xxxxxx",
        "xxx xxx",
    }
    assert len({get_subword_ids(model, text) for text in texts}) == len(texts)


@pytest.mark.parametrize("sizes", [{}, {"n_fragments": 0}], ids=["fragments", "bytes"])
def test_rare_words_are_used_as_targets_and_context(spark, sizes):
    # Synthetic phrases whose rare words are deliberately swapped or scrambled below.
    phrases = ["a a kolimu a a", "b b trensy b b"]
    rows = [
        (n, " ".join(random.Random(n).choices(phrases, k=20)), None) for n in range(200)
    ]
    config = TrainingConfig(vocabulary_size=2, batch_size=64, **sizes)
    trained_model = train_model(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(1), config
    )
    pairs = [("kolimu", "trensy"), ("trensy", "kolimu"), ("umilok", "ysnert")]
    _, (original_score, swapped_score, scrambled_score) = trained_model.score(
        pa.array(["a a %s a a b b %s b b" % pair for pair in pairs])
    )
    assert original_score > max(swapped_score, scrambled_score) + 5


def test_training_covers_every_position(spark):
    text = " ".join(f"w{n}" for n in range(50))
    documents = spark.createDataFrame([(1, text, None)], DOCUMENTS_SCHEMA).coalesce(1)
    models = [
        train_model(documents, TrainingConfig(n_classes=1, epochs=epochs, averagings=1))
        for epochs in (0, 1)
    ]
    initial_biases, trained_biases = (
        lm.network.layers(lm.weights).tokens[list(get_subword_ids(lm, text)), -1]
        for lm in models
    )
    # In a single step, a word's bias increases only if the word is a target.
    assert (trained_biases > initial_biases).all()


def test_model_trained_on_blank_corpus_scores_any_text(spark):
    blank_model = train_model(
        spark.createDataFrame([(1, " ", None)], DOCUMENTS_SCHEMA).coalesce(1)
    )
    n_words, totals = blank_model.score(pa.array(["ab c", None]))
    assert n_words.tolist() == [2, 0] and totals == pytest.approx(
        [-3 * math.log(512), 0], rel=1e-5
    )


def test_score_is_sum_of_token_log_probabilities(spark, model):
    words = ["w1", "w8", "unheard,", "W0", "w0"]
    ids = [subword for word in words for subword in get_subword_ids(model, word)]
    padding = [model.network.edge_id] * 2
    padded, expected = padding + ids + padding, 0.0
    for pos in range(len(ids)):
        context = np.array([padded[pos : pos + 2] + padded[pos + 3 : pos + 5]])
        expected += model.network.log_probabilities(
            model.weights, context, np.array([ids[pos]])
        )[0]
    rows = [
        *make_edge_case_documents(),
        (1, "w1 w8\nunheard, W0 w0", None),
        (2, "w3", None),
    ]
    scored_rows = score_documents(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(1), model
    ).collect()
    scores_by_doc = {row.doc_id: row[3:] for row in scored_rows}
    assert len(scored_rows) == len(rows)
    assert scores_by_doc[1] == pytest.approx(
        (5, expected, expected / 5, -expected / math.log(2) / 20), rel=1e-5
    )
    assert (
        scores_by_doc[1001]
        == scores_by_doc[1002]
        == scores_by_doc[1003]
        == (0, 0.0, None, None)
    )
