"""Validate, save and load tables of model checkpoints without collecting their weights to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    lit,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from hemifit.functions.numeric import all_finite
from hemifit.network.architecture import hidden_widths, layer_shapes
from hemifit.network.models import CheckpointError, Model, load_from_cards
from hemifit.operators.joins import attach
from hemifit.session import create_small_dataframe
from hemifit.sources.inputs import SCHEMAS
from hemifit.sources.tables import VERSION, Log
from hemifit.sources.workspace import materialize

TENSOR_KEYS = ["model_id", "layer", "kind"]


def _expected_tensors(models_df: DataFrame) -> DataFrame:
    """Return the expected number of ``chunks`` and chunk ``length`` for each tensor in each model's architecture."""
    shapes = layer_shapes(
        col("n_inputs"), hidden_widths(col("width"), col("nhl"), col("nhu"))
    )
    is_weight = col("kind") == "weight"
    return (
        models_df.select("model_id", posexplode(shapes).alias("layer", "shape"))
        .withColumn("kind", explode(lit(["weight", "bias"])))
        .select(
            *TENSOR_KEYS,
            when(is_weight, col("shape.units"))
            .otherwise(1)
            .cast("bigint")
            .alias("chunks"),
            when(is_weight, col("shape.inputs"))
            .otherwise(col("shape.units"))
            .alias("length"),
        )
    )


def validate(models_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Return the ``status`` of every expected or stored tensor, and whether its model is ``loadable``."""
    stored_df = weights_df.groupBy(*TENSOR_KEYS).agg(
        F.sum(size("cells")).alias("n_cells"),
        array(
            count("*"),
            F.min("chunk"),
            F.max("chunk"),
            F.min(size("cells")),
            F.max(size("cells")),
        ).alias("layout"),
        bool_and(all_finite("cells")).alias("finite"),
    )
    chunks, length = col("chunks"), col("length")
    status = (
        when(col("layout").isNull(), "missing")
        .when(chunks.isNull(), "unexpected")
        .when(
            col("layout") != array(chunks, lit(0), chunks - 1, length, length),
            "bad_shape",
        )
        .when(~col("finite"), "non_finite")
        .otherwise("ok")
    )
    tensors_df = materialize(
        _expected_tensors(models_df)
        .join(stored_df, TENSOR_KEYS, "full")
        .select(
            *TENSOR_KEYS,
            coalesce("n_cells", lit(0)).alias("n_cells"),
            (chunks * length).alias("expected_cells"),
            status.alias("status"),
        )
    )
    model_status_df = tensors_df.groupBy("model_id").agg(
        bool_and(col("status") == "ok").alias("loadable")
    )
    return attach(tensors_df, model_status_df, ["model_id"])


def list_tensors(weights_df: DataFrame) -> DataFrame:
    """Return one row per tensor with its ``shape`` and its ``cells`` in chunk order."""
    n_cells = F.sum(size("cells"))
    max_chunk_length = F.max(size("cells"))
    shape = when(
        col("kind") == "weight", array(count("*"), max_chunk_length)
    ).otherwise(array(n_cells))
    sorted_chunks = sort_array(collect_list(struct("chunk", "cells")))
    return weights_df.groupBy(*TENSOR_KEYS).agg(
        shape.cast("array<int>").alias("shape"),
        flatten(sorted_chunks["cells"]).alias("cells"),
    )


class CheckpointStore:
    """Checkpoints partitioned by model, each holding the weights and a ``card`` with the architecture and scalers.

    Saving a model again supersedes its entire checkpoint and does not affect other models.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        card_schema = StructType.fromDDL(SCHEMAS["models"])
        self._card_fields = card_schema.names
        self._table = Log(
            spark,
            path,
            f"{SCHEMAS['model_weights']}, card {card_schema.simpleString()}",
            ["model_id"],
        )

    def save_all(self, models_df: DataFrame, weights_df: DataFrame) -> None:
        """Save every model in ``models_df`` with its matching rows from ``weights_df``."""
        cards_df = models_df.select(
            "model_id", struct(*self._card_fields).alias("card")
        )
        checkpoints_df = weights_df.join(
            models_df, "model_id", "left_semi"
        ).unionByName(cards_df, allowMissingColumns=True)
        self._table.append(checkpoints_df.hint("rebalance", "model_id"))

    def load_all(self) -> tuple[DataFrame, DataFrame]:
        """Return the ``models`` and ``model_weights`` tables for the latest checkpoint of every model."""
        versions_df = self._table.read_versions()
        cards_by_model = versions_df.filter(col("kind").isNull()).groupBy("model_id")
        cards_df = cards_by_model.agg(
            F.max(VERSION).alias(VERSION), max_by("card", VERSION).alias("card")
        )
        weights_df = versions_df.filter(col("kind").isNotNull()).join(
            cards_df, ["model_id", VERSION], "left_semi"
        )
        return cards_df.select("card.*"), weights_df.drop("card", VERSION)

    def save(self, model: Model) -> None:
        """Save one model."""
        spark = self._table.spark
        card_df = create_small_dataframe(spark, [model.card()], SCHEMAS["models"])
        self.save_all(
            card_df,
            create_small_dataframe(spark, model.chunks(), SCHEMAS["model_weights"]),
        )

    def load(self, model_id: int) -> Model:
        """Load the latest checkpoint of one model, reading only its partition."""
        versions_df = self._table.read_versions().filter(col("model_id") == model_id)
        latest = (
            versions_df.filter(col("kind").isNull())
            .select("card", VERSION)
            .orderBy(desc(VERSION))
            .first()
        )
        if latest is None:
            raise CheckpointError(
                f"There is no checkpoint of model {model_id} in {self._table.path}"
            )
        weights_df = versions_df.filter(
            col("kind").isNotNull() & (col(VERSION) == latest[VERSION])
        )
        return load_from_cards([latest.card], weights_df.drop("card", VERSION))[0]
