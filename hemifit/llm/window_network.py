"""A neural network that predicts a masked token from its surrounding context window."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from hemifit.llm.arrays import lengths_to_offsets, run_start_mask

# Bounded activations keep logits far below this limit, and its exponential still fits in float32.
_MAX_LOGIT = 60
# Softmax makes several passes over the logits, so classes are processed in chunks that fit in a core's cache.
LOGITS_PER_CHUNK = 2**18

# Called with a layer name, a row selection and the gradient of those rows. It may overwrite the gradient.
GradientCallback = Callable[[str, slice | np.ndarray, np.ndarray], None]


class Layers(NamedTuple):
    """Per-layer views of a flat weight or gradient vector. Biases are stored in a matrix's last column."""

    embeddings: np.ndarray
    hidden: np.ndarray
    classes: np.ndarray
    tokens: np.ndarray


@dataclass(frozen=True)
class WindowNetwork:
    """Embeddings of ``radius`` tokens on each side, a tanh layer, and a two-level hierarchical softmax.

    The first level predicts a token class (class ``c`` starts at ``class_bounds[c]``) and the second a token within
    it, so each prediction scores only a small part of the vocabulary. The id after the last token is used as padding.
    """

    class_bounds: np.ndarray
    radius: int
    embedding_size: int
    hidden_size: int

    @property
    def edge_id(self) -> int:
        """The token id used to pad both ends of a text."""
        return int(self.class_bounds[-1])

    @property
    def _shapes(self) -> list[tuple[int, int]]:
        return [
            (self.edge_id + 1, self.embedding_size),
            (self.hidden_size, 2 * self.radius * self.embedding_size + 1),
            (len(self.class_bounds) - 1, self.hidden_size + 1),
            (self.edge_id, self.hidden_size + 1),
        ]

    @cached_property
    def _class_of(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.class_bounds) - 1, dtype=np.uint16),
            np.diff(self.class_bounds),
        )

    def layers(self, vector: np.ndarray) -> Layers:
        """Split a flat vector into per-layer matrix views."""
        parts = np.split(
            vector, np.cumsum([rows * columns for rows, columns in self._shapes])[:-1]
        )
        return Layers(
            *(
                part.reshape(shape)
                for part, shape in zip(parts, self._shapes, strict=True)
            )
        )

    def initial_weights(self, counts: np.ndarray, seed: int) -> np.ndarray:
        """Return initial weights that predict the unigram distribution of ``counts``, regardless of context."""
        rng = np.random.default_rng(seed)
        weights = np.zeros(
            sum(rows * columns for rows, columns in self._shapes), np.float32
        )
        layers = self.layers(weights)
        layers.embeddings[:] = rng.normal(0, 0.3, layers.embeddings.shape)
        layers.hidden[:] = rng.normal(
            0, layers.hidden.shape[1] ** -0.5, layers.hidden.shape
        )
        layers.classes[:, -1] = np.log(
            np.add.reduceat(counts, self.class_bounds[:-1]) / counts.sum()
        )
        layers.tokens[:, -1] = np.log(counts / counts.sum())
        return weights

    def log_probabilities(
        self,
        weights: np.ndarray,
        contexts: np.ndarray,
        targets: np.ndarray,
        gradient: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return log P(target | context) per row, adding the gradient of their sum to ``gradient`` if given."""

        def accumulate(layer: str, rows: slice | np.ndarray, grads: np.ndarray) -> None:
            getattr(self.layers(gradient), layer)[rows] += grads

        return self.evaluate(
            self.layers(weights),
            contexts,
            targets,
            None if gradient is None else accumulate,
        )

    def evaluate(
        self,
        layers: Layers,
        contexts: np.ndarray,
        targets: np.ndarray,
        on_gradient: GradientCallback | None,
    ) -> np.ndarray:
        """Compute :meth:`log_probabilities`, passing the gradient to ``on_gradient`` in chunks that fit the CPU cache.

        Only the weight rows used by the batch are passed. Each is passed once, after its last use, so the callback
        can safely update it in place.
        """
        classes = self._class_of.take(targets)
        order = np.argsort(classes, kind="stable")
        contexts, targets, classes = (
            array.take(order, axis=0).astype(np.intp)
            for array in (contexts, targets, classes)
        )
        inputs = layers.embeddings.take(contexts, axis=0).reshape(len(targets), -1)
        # Append a bias unit for the next layer; its tanh activation is always 1.
        hidden_weights = np.vstack([layers.hidden, np.zeros_like(layers.hidden[0])])
        hidden_weights[-1, -1] = np.inf
        activations = inputs @ hidden_weights[:, :-1].T
        activations += hidden_weights[:, -1].copy()
        np.tanh(activations, out=activations)

        single_group = np.array([[0, len(layers.classes)], [0, len(targets)]])
        log_probs, hidden_grads = _softmax(
            layers.classes,
            activations,
            classes,
            single_group,
            on_gradient and partial(on_gradient, "classes"),
        )
        on_token_gradient = on_gradient and partial(on_gradient, "tokens")
        for chunk, group_offsets in self._runs(classes):
            token_log_probs, chunk_grads = _softmax(
                layers.tokens,
                activations[chunk],
                targets[chunk],
                group_offsets,
                on_token_gradient,
            )
            log_probs[chunk] += token_log_probs
            if on_gradient:
                hidden_grads[chunk] += chunk_grads
        if on_gradient:
            squares = np.square(activations)
            hidden_grads *= np.subtract(1, squares, out=squares)
            hidden_grads = hidden_grads[:, :-1]
            on_gradient(
                "embeddings",
                *self._sums_by_token(
                    contexts.ravel(), hidden_grads @ layers.hidden[:, :-1]
                ),
            )
            on_gradient(
                "hidden",
                slice(None),
                np.column_stack(
                    [hidden_grads.T @ inputs, hidden_grads.T @ activations[:, -1]]
                ),
            )
        unsorted_log_probs = np.empty(len(targets))
        unsorted_log_probs[order] = log_probs
        return unsorted_log_probs

    def _runs(self, classes: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Split class-sorted examples into chunks of whole classes, yielding each with its softmax group offsets."""
        offsets = np.array(
            [self.class_bounds, classes.searchsorted(np.arange(len(self.class_bounds)))]
        )
        n_tokens, n_examples = offsets[:, 1:] - offsets[:, :-1]
        chunk_starts = np.flatnonzero(
            run_start_mask(
                lengths_to_offsets(n_tokens * n_examples)[:-1] // LOGITS_PER_CHUNK
            )
        )
        for start, stop in pairwise([*chunk_starts.tolist(), len(n_tokens)]):
            chunk = slice(offsets[1, start], offsets[1, stop])
            if chunk.stop > chunk.start:
                yield chunk, offsets[:, start : stop + 1] - [[0], [chunk.start]]

    def _sums_by_token(
        self, tokens: np.ndarray, grads: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct tokens and their embedding gradients, summed over all occurrences."""
        is_used = np.zeros(self.edge_id + 1, bool)
        token_to_row = np.empty(self.edge_id + 1, np.intp)
        is_used[tokens] = True
        distinct_tokens = np.flatnonzero(is_used)
        token_to_row[distinct_tokens] = np.arange(len(distinct_tokens))
        sums = np.zeros((len(distinct_tokens), self.embedding_size), grads.dtype)
        # View the values as complex numbers to add two columns at once.
        sums_view = (
            sums if self.embedding_size % 2 else sums.view(np.result_type(sums, 1j))
        )
        flat_idx = (
            np.arange(sums_view.size)
            .reshape(sums_view.shape)
            .take(token_to_row[tokens], axis=0)
        )
        np.add.at(
            sums_view.ravel(), flat_idx.ravel(), grads.ravel().view(sums_view.dtype)
        )
        return distinct_tokens, sums


def _softmax(
    weights: np.ndarray,
    activations: np.ndarray,
    targets: np.ndarray,
    group_offsets: np.ndarray,
    on_gradient: Callable | None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return the log-probability of each example's target row of ``weights``, normalised within its group.

    ``group_offsets`` holds the row offsets and the example offsets of the groups. If ``on_gradient`` is given, it is
    called with each group's rows and their gradients, and the activation gradients are also returned.
    """
    n_rows, n_examples = np.diff(group_offsets)
    block_offsets = lengths_to_offsets(n_rows * n_examples)
    scores = np.empty(block_offsets[-1], activations.dtype)
    sums = np.ones(len(activations), activations.dtype)
    base_idx = (
        block_offsets[:-1] - group_offsets[0, :-1] * n_examples - group_offsets[1, :-1]
    )
    target_idx = (
        np.repeat(base_idx, n_examples)
        + targets * np.repeat(n_examples, n_examples)
        + np.arange(len(activations))
    )
    # Each block has one column per example, which makes summing over rows fast. Single-row groups can be skipped.
    group_slices = zip(
        *(
            map(slice, offsets, offsets[1:])
            for offsets in (*group_offsets.tolist(), block_offsets.tolist())
        ),
        strict=True,
    )
    blocks = [
        (rows, examples, scores[block_slice].reshape(rows.stop - rows.start, -1))
        for rows, examples, block_slice in group_slices
        if rows.stop - rows.start > 1 and examples.stop > examples.start
    ]
    scores[target_idx] = 1
    for rows, examples, block in blocks:
        weights[rows].dot(activations[examples].T, block)
    if max(scores.max(), -scores.min()) > _MAX_LOGIT:
        np.clip(scores, -_MAX_LOGIT, _MAX_LOGIT, out=scores)
    for _, examples, block in blocks:
        _sum_columns(np.exp(block, block), sums[examples])
    log_probs = np.log(scores[target_idx]) - np.log(sums)
    if on_gradient is None:
        return log_probs, None
    scores[target_idx] -= sums
    scale = (-1 / sums)[:, None]
    scaled_activations = activations * scale
    activation_grads = np.zeros_like(activations)
    for rows, examples, block in blocks:
        block.T.dot(weights[rows], activation_grads[examples])
        on_gradient(rows, block.dot(scaled_activations[examples]))
    return log_probs, np.multiply(activation_grads, scale, out=activation_grads)


def _sum_columns(block: np.ndarray, out: np.ndarray) -> None:
    """Sum each column into ``out``, adding in the same order as ``block.sum(axis=0)``.

    Calling ``block.sum`` directly is slow for narrow blocks, unless they have exactly one column.
    """
    if len(out) > 1:
        np.einsum("ij->j", block, out=out)
    else:
        np.add.reduce(block, out=out)
