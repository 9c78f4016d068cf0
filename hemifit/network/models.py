"""Saved networks with their scalers, serialized to and from the ``models`` and ``model_weights`` tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from hemifit.functions.naming import TARGET
from hemifit.functions.scalers import Scaler
from hemifit.network.architecture import Architecture
from hemifit.network.layers import get_layer_views
from hemifit.operators.scaling import apply_scalers
from hemifit.sources.inputs import read_inputs

# Maximum number of parameters broadcast per job. The largest network in the search space has 36 million.
MAX_BROADCAST_PARAMS = 40_000_000
MAX_BROADCAST_MODELS = 1_000

Scalers = tuple[tuple[Scaler, ...], Scaler]


class CheckpointError(ValueError):
    """Raised when a checkpoint is missing, lacks a scaler or does not match its declared architecture."""


@dataclass(frozen=True, eq=False)
class Model:
    """A network ready for inference, with a fitted scaler for each feature and for the target."""

    model_id: int
    model_name: str
    feature_set: str
    normalization: str
    architecture: Architecture
    x_scalers: tuple[Scaler, ...]
    y_scaler: Scaler
    weights: np.ndarray = field(repr=False)
    stage: str = "final"
    trial_id: int | None = None

    def __post_init__(self) -> None:
        if [scaler.is_fitted for scaler in self.x_scalers] != [
            True
        ] * self.architecture.n_inputs:
            raise CheckpointError(
                f"Model {self.model_name} does not have one scaler for each feature"
            )
        if not self.y_scaler.is_fitted:
            raise CheckpointError(f"Model {self.model_name} lacks its target scaler")

    def in_scaled_units(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Apply the model's scalers to the given feature columns and the target."""
        scalers = zip(
            [*features, TARGET], [*self.x_scalers, self.y_scaler], strict=True
        )
        return apply_scalers(df, dict(scalers))

    def card(self) -> dict:
        """Return the model's metadata record for the ``models`` table."""
        return {
            **vars(self),
            **asdict(self.architecture),
            "x_scalers": [asdict(scaler) for scaler in self.x_scalers],
            "y_scaler": asdict(self.y_scaler),
        }

    def chunks(self) -> list[dict]:
        """Return the model's weight chunks as records for the ``model_weights`` table."""
        return [
            {
                "model_id": self.model_id,
                "layer": layer,
                "kind": kind,
                "chunk": chunk,
                "cells": values,
            }
            for (layer, kind, chunk), values in get_chunk_views(
                self.weights, self.architecture
            ).items()
        ]


def get_chunk_views(
    vector: np.ndarray, architecture: Architecture
) -> dict[tuple[int, str, int], np.ndarray]:
    """Return views of a flat vector keyed by (layer, kind, chunk), matching the checkpoint layout."""
    return {
        (index, kind, chunk): values
        for index, layer in enumerate(get_layer_views(vector, architecture))
        for kind, tensor in layer._asdict().items()
        for chunk, values in enumerate(np.atleast_2d(tensor))
    }


def check_broadcastable(architecture: Architecture) -> None:
    """Raise ``ValueError`` if the network is too large to broadcast to every task."""
    if architecture.n_params > MAX_BROADCAST_PARAMS:
        raise ValueError(
            f"{architecture} has more than {MAX_BROADCAST_PARAMS:,} parameters"
        )


def read_model(spark: SparkSession, data_dir: str, model_name: str) -> Model:
    """Load a model by name from the input tables. Raise ``CheckpointError`` if it is missing or corrupt."""
    models_df, weights_df = read_inputs(spark, data_dir, "models", "model_weights")
    card = models_df.filter(col("model_name") == model_name).orderBy("model_id").first()
    if card is None:
        raise CheckpointError(f"There is no model named {model_name!r}")
    return load_from_cards([card], weights_df)[0]


def load_in_groups(
    models_df: DataFrame, weights_df: DataFrame
) -> Iterator[list[Model]]:
    """Yield all models in the table in groups small enough to broadcast."""
    cards, group_params = [], 0
    for card in models_df.toLocalIterator():
        n_params = _parse_architecture(card).n_params
        if cards and (
            group_params + n_params > MAX_BROADCAST_PARAMS
            or len(cards) == MAX_BROADCAST_MODELS
        ):
            yield load_from_cards(cards, weights_df)
            cards, group_params = [], 0
        cards.append(card)
        group_params += n_params
    yield load_from_cards(cards, weights_df)


def load_from_cards(
    cards: list[Row], weights_df: DataFrame, scalers: Scalers | None = None
) -> list[Model]:
    """Load models from their metadata rows in ``models`` and validate their stored weights.

    If provided, ``scalers`` overrides the stored feature and target scalers.
    """
    n_expected_chunks = sum(
        sum(_parse_architecture(card).sizes[1:]) + card.nhl + 1 for card in cards
    )
    selected_df = weights_df.filter(
        col("model_id").isin([card.model_id for card in cards])
    )
    # Collecting one row more than the architectures declare is enough to detect extra chunks.
    stored = selected_df.limit(n_expected_chunks + 1).toArrow()
    if len(stored) > n_expected_chunks:
        names = ", ".join(card.model_name for card in cards)
        raise CheckpointError(
            f"A checkpoint among {names} does not fit its architecture: it has extra chunks"
        )
    model_ids = stored["model_id"].to_numpy()
    return [
        _build_model(card, stored.filter(model_ids == card.model_id), scalers)
        for card in cards
    ]


def _parse_architecture(card: Row) -> Architecture:
    try:
        architecture = Architecture(
            card.n_inputs, card.nhl, card.nhu, card.width, card.dropout
        )
    except ValueError as error:
        raise CheckpointError(
            f"Model {card.model_name} declares no valid architecture: {error}"
        ) from error
    check_broadcastable(architecture)
    return architecture


def _parse_scaler(stored: Row | None) -> Scaler:
    return Scaler(**stored.asDict()) if stored else Scaler()


def _build_model(card: Row, stored: pa.Table, scalers: Scalers | None) -> Model:
    architecture = _parse_architecture(card)
    x_scalers, y_scaler = scalers or (
        tuple(map(_parse_scaler, card.x_scalers or ())),
        _parse_scaler(card.y_scaler),
    )
    error_prefix = f"The checkpoint of {card.model_name} does not fit its architecture"
    vector = np.full(architecture.n_params, np.nan, dtype=np.float32)
    chunk_views = get_chunk_views(vector, architecture)
    chunk_keys = zip(
        *(stored[name].to_pylist() for name in ("layer", "kind", "chunk")), strict=True
    )
    for key, values in zip(chunk_keys, stored["cells"].to_numpy(), strict=True):
        if key not in chunk_views or len(values) != len(chunk_views[key]):
            raise CheckpointError(
                f"{error_prefix}: it has {len(values)} cells at layer, kind and chunk {key}"
            )
        chunk_views[key][:] = values
    if not np.isfinite(vector).all():
        raise CheckpointError(f"{error_prefix}: some cells are missing or not finite")
    return Model(
        model_id=card.model_id,
        model_name=card.model_name,
        feature_set=card.feature_set,
        normalization=card.normalization,
        architecture=architecture,
        x_scalers=x_scalers,
        y_scaler=y_scaler,
        weights=vector,
        stage=card.stage,
        trial_id=card.trial_id,
    )
