"""Document scoring by masked pseudo-likelihood, using a context-window network trained on the corpus itself."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc,
    lit,
    octet_length,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from hemifit.llm.arrays import concat_ranges
from hemifit.llm.frames import (
    SHUFFLE_CLEANUP,
    distilled,
    prepare_tasks,
    stash_columns,
    text_or_empty,
    restore_columns,
    with_arrow_columns,
)
from hemifit.llm.subwords import (
    FRAGMENT_BYTES,
    N_BYTE_SUBWORDS,
    Vocabulary,
    fragment_keys,
    word_keys,
)
from hemifit.llm.texts import Texts, Words
from hemifit.llm.window_network import Layers, WindowNetwork
from hemifit.network.vector_sums import FAN_IN, CHUNK_SCHEMA, sum_chunks, to_chunks
from hemifit.session import unless_configured
from hemifit.sources.workspace import materialize

TOKENS_PER_PASS = 2**13
# Without this, a weight's first Adagrad steps would be as large as the learning rate regardless of its gradient.
_ADAGRAD_INITIAL_ACCUMULATOR = 1.0


@dataclass(frozen=True)
class TrainingConfig:
    """Network dimensions and training hyperparameters.

    Up to ``vocabulary_size`` frequent words are kept whole. Other words are encoded using ``n_fragments`` frequent
    fragments with byte fallback, so these sizes control how finely a word is split, not whether it is predicted.

    Each epoch covers all documents in ``averagings`` rounds. In each round, every task runs Adagrad on a subset of
    its partition, and the weights are then averaged across tasks.
    """

    vocabulary_size: int = 8192
    n_classes: int = 32
    radius: int = 2
    embedding_size: int = 16
    hidden_size: int = 32
    epochs: int = 1
    averagings: int = 4
    batch_size: int = 1024
    learning_rate: float = 0.1
    seed: int = 0
    n_fragments: int = 4096


@dataclass(frozen=True)
class SubwordBatch:
    """A batch of texts as subword ``ids``, padded between texts; ``places`` holds the non-padding positions.

    The positions of text ``i`` start at ``places[bounds[i]]`` and cover its ``n_words[i]`` words.
    """

    ids: np.ndarray
    places: np.ndarray
    bounds: np.ndarray
    n_words: np.ndarray

    def windows(
        self, positions: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the context and target subword ids for the given positions."""
        full_windows = np.column_stack(
            [self.ids.take(positions + offset) for offset in range(-radius, radius + 1)]
        )
        return np.delete(full_windows, radius, axis=1), full_windows[:, radius]


@dataclass(frozen=True)
class MaskedModel:
    """A masked language model, a few megabytes in size, whose subword vocabulary can encode any word."""

    vocabulary: Vocabulary
    network: WindowNetwork
    weights: np.ndarray

    def read(self, column: pa.Array) -> SubwordBatch:
        """Tokenize texts into subwords."""
        texts = Texts.of(column)
        radius = self.network.radius
        padding_id = self.network.edge_id
        words = texts.words()
        subwords, starts = self.vocabulary.cut(words)
        bounds = np.searchsorted(starts, texts.bounds)
        positions = concat_ranges(
            bounds[:-1] + radius * np.arange(1, len(column) + 1), np.diff(bounds)
        )
        ids = np.full(
            len(subwords) + radius * (len(column) + 1),
            padding_id,
            np.min_scalar_type(padding_id),
        )
        ids[positions] = subwords
        return SubwordBatch(ids, positions, bounds, np.diff(words.bounds))

    def score(self, column: pa.Array) -> list[np.ndarray]:
        """Return each text's word count and the sum of its subwords' conditional log-probabilities."""
        subwords = self.read(column)
        scores = np.empty(len(subwords.places))
        for start in range(0, len(scores), TOKENS_PER_PASS):
            chunk = slice(start, start + TOKENS_PER_PASS)
            windows = subwords.windows(subwords.places[chunk], self.network.radius)
            scores[chunk] = self.network.log_probabilities(self.weights, *windows)
        has_words = subwords.n_words > 0
        totals = np.zeros(len(column))
        totals[has_words] = np.add.reduceat(scores, subwords.bounds[:-1][has_words])
        return [subwords.n_words, totals]


def train_model(
    documents: DataFrame,
    recipe: TrainingConfig = TrainingConfig(),
    text_column: str = "text",
) -> MaskedModel:
    """Build a subword vocabulary from corpus frequencies and train the network on all documents.

    Each epoch masks every subword of every text once. The weights depend on the seed and the input partitioning.
    Duplicate rows count once per occurrence. A corpus without words produces a model with a uniform distribution
    over bytes.
    """
    prepare_tasks(documents.sparkSession)
    texts = documents.select(text_or_empty(text_column).alias("text"))
    model = _build_unigram_model(texts, recipe)
    squares = np.full_like(model.weights, _ADAGRAD_INITIAL_ACCUMULATOR)
    n_tasks = texts.rdd.getNumPartitions()
    for turn in range(recipe.epochs * recipe.averagings):
        round_texts = texts.filter(
            pmod(xxhash64("text"), lit(recipe.averagings)) == turn % recipe.averagings
        )
        partial_sums = round_texts.mapInArrow(
            partial(_train_partition, model, squares, recipe, turn), CHUNK_SCHEMA
        )
        with unless_configured(documents.sparkSession, SHUFFLE_CLEANUP, True):
            # Aggregate weights on the executors even when there are few tasks, so the driver only collects the sum.
            totals = sum_chunks(
                partial_sums, max(n_tasks, FAN_IN), 2 * model.weights.nbytes
            )
        for sums in totals.values():
            n_examples = float(sums["n_examples"][0])
            weights, squares = (
                np.asarray(sums[name]) / n_examples for name in ("weights", "squares")
            )
            model = replace(model, weights=weights)
    return model


def score_documents(
    documents: DataFrame, model: MaskedModel, text_column: str = "text"
) -> DataFrame:
    """Score each full text by predicting every token from its left and right context.

    Tokens are split on ASCII whitespace and keep their case and punctuation, which help identify low-quality text.
    Each subword is masked in turn and predicted from the surrounding subwords, however rare its token. Adds
    ``n_tokens``, ``pseudo_log_likelihood`` (the sum of the subwords' natural log-probabilities) and two
    length-normalised scores: ``mean_log_probability`` per token and ``bits_per_byte``. Bits per byte is unusually
    high for garbled text and unusually low for repetitive text, so filters should drop both tails.

    A null or empty text has no tokens, a sum of 0 and null ratios. Rows are scored independently and without a
    shuffle, so ids and duplicate rows do not affect the result.
    """
    rows = stash_columns(documents, text=text_or_empty(text_column))
    scored = with_arrow_columns(
        rows, model.score, ["text"], "n_tokens bigint, pseudo_log_likelihood double"
    )
    mean = try_divide("pseudo_log_likelihood", "n_tokens")
    bits = when(
        col("n_tokens") > 0,
        col("pseudo_log_likelihood") / -math.log(2) / octet_length("text"),
    )
    return restore_columns(
        documents,
        scored,
        "n_tokens",
        "pseudo_log_likelihood",
        mean_log_probability=mean,
        bits_per_byte=bits,
    )


@distilled
def _count_top_tokens(
    texts: DataFrame, keys_of: Callable[[Words], np.ndarray], size: int
) -> DataFrame:
    """Return the top ``size`` (``token``, ``n``) rows by count. The top row has a null token and holds the total."""

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = keys_of(Texts.of(batch["text"]).words())
            yield pa.record_batch(list(np.unique_counts(keys)), ["token", "n"])
            yield pa.record_batch(
                [pa.nulls(1, pa.int64()), pa.array([len(keys)])], ["token", "n"]
            )

    token_counts = (
        texts.mapInArrow(count_tokens, "token bigint, n bigint")
        .groupBy("token")
        .agg(F.sum("n").alias("n"))
    )
    token_counts = materialize(token_counts)
    # Find the minimum qualifying count first, to avoid sending every partition's local top-k to a single task.
    histogram = (
        token_counts.groupBy("n").count().orderBy(desc("n")).limit(size).toArrow()
    )
    n_above = np.cumsum(histogram["count"].to_numpy()) - histogram["count"].to_numpy()
    min_count = min(histogram["n"].filter(n_above < size).to_pylist(), default=0)
    return (
        token_counts.filter(col("n") >= min_count)
        .orderBy(desc("n"), asc_nulls_first("token"))
        .limit(size)
    )


def _collect_top_tokens(
    texts: DataFrame, keys_of: Callable[[Words], np.ndarray], size: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Collect the ``size`` most frequent keys, their counts, and the total count of all other keys."""
    ranked = _count_top_tokens(texts, keys_of, size + 1).toArrow()
    ranked = ranked.sort_by(
        [("n", "descending"), ("token", "ascending")], null_placement="at_start"
    )
    counts = ranked["n"].to_numpy()
    return (
        ranked["token"][1:].to_numpy(),
        counts[1:],
        counts[:1].sum() - counts[1:].sum(),
    )


def _build_unigram_model(texts: DataFrame, recipe: TrainingConfig) -> MaskedModel:
    """Build the vocabulary and initialise an untrained model from its counts. Single bytes start equally likely."""
    words, word_counts, _ = _collect_top_tokens(
        texts, word_keys, recipe.vocabulary_size
    )
    fragments, fragment_counts, n_oov_fragments = _collect_top_tokens(
        texts, partial(fragment_keys, words), recipe.n_fragments
    )
    byte_counts = np.full(
        N_BYTE_SUBWORDS, 1 + n_oov_fragments * FRAGMENT_BYTES / N_BYTE_SUBWORDS
    )
    counts = np.concatenate([word_counts, fragment_counts, byte_counts])
    order = np.argsort(-counts, kind="stable")
    vocabulary = Vocabulary(words, fragments, np.argsort(order))
    counts = counts[order]
    # Binning by equal square-root frequency mass puts frequent tokens in small classes, which are fast to evaluate.
    cumulative_mass = np.cumsum(np.sqrt(counts))
    class_bounds = np.searchsorted(
        cumulative_mass,
        np.linspace(0, cumulative_mass[-1], recipe.n_classes + 1),
        "right",
    )
    network = WindowNetwork(
        np.unique(class_bounds),
        recipe.radius,
        recipe.embedding_size,
        recipe.hidden_size,
    )
    return MaskedModel(
        vocabulary, network, network.initial_weights(counts, recipe.seed)
    )


def _sparse_adagrad_step(
    weights: Layers,
    squares: Layers,
    learning_rate: float,
    layer: str,
    rows: slice | np.ndarray,
    slopes: np.ndarray,
) -> None:
    """Apply an Adagrad update to the given rows of a layer. Rows without a gradient need no update."""
    matrix = getattr(weights, layer)
    accumulators = getattr(squares, layer)
    if isinstance(rows, slice):
        _apply_adagrad_update(matrix[rows], accumulators[rows], learning_rate, slopes)
        return
    copies = matrix.take(rows, axis=0), accumulators.take(rows, axis=0)
    _apply_adagrad_update(*copies, learning_rate, slopes)
    # Writing a row back as a single void-dtype item is several times faster than writing it element by element.
    row_dtype = f"V{matrix[0].nbytes}"
    matrix.view(row_dtype)[:, 0][rows], accumulators.view(row_dtype)[:, 0][rows] = (
        copy.view(row_dtype)[:, 0] for copy in copies
    )


def _apply_adagrad_update(
    weights: np.ndarray, squares: np.ndarray, learning_rate: float, slopes: np.ndarray
) -> None:
    buffer = np.square(slopes)
    squares += buffer
    slopes /= np.sqrt(squares, buffer)
    slopes *= learning_rate
    weights += slopes


def _train_partition(
    model: MaskedModel,
    squares: np.ndarray,
    recipe: TrainingConfig,
    turn: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train on one partition and yield its example-weighted partial sums for model averaging."""
    partition_id = TaskContext.get().partitionId()
    rng = np.random.default_rng([recipe.seed, turn, partition_id])
    weights = model.weights.copy()
    squares = squares.copy()
    n_examples = 0
    layers = model.network.layers(weights)
    step = partial(
        _sparse_adagrad_step,
        layers,
        model.network.layers(squares),
        recipe.learning_rate,
    )
    for batch in batches:
        subwords = model.read(batch["text"])
        contexts, targets = subwords.windows(
            rng.permutation(subwords.places), recipe.radius
        )
        n_examples += len(targets)
        for start in range(0, len(targets), recipe.batch_size):
            minibatch = slice(start, start + recipe.batch_size)
            model.network.evaluate(
                layers, contexts[minibatch], targets[minibatch], step
            )
    if n_examples:
        sums = {"weights": weights * n_examples, "squares": squares * n_examples}
        yield from to_chunks(
            0, partition_id, [*sums.items(), ("n_examples", np.array([n_examples]))]
        )
