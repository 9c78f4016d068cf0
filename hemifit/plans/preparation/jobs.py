"""Jobs that shuffle, split and prepare rows for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hemifit.experiment import Experiment, Settings
from hemifit.functions.randomness import DEFAULT_SEED
from hemifit.operators import datasets, splitting
from hemifit.operators.splitting import BATCH_SIZE, DEFAULT_SPLIT_RATIOS, Shares
from hemifit.sources import lots
from hemifit.sources.inputs import read_input
from hemifit.sources.samples import TRAINING
from hemifit.sources.workspace import scratch_scope


def shuffle_rows(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign consecutive positions to all measurements in a reproducible random order."""
    return splitting.shuffle(
        read_input(spark, data_dir, "samples").select("row_id", "folder"), seed
    )


def split_exact(
    spark: SparkSession, data_dir: str, shares: Shares = DEFAULT_SPLIT_RATIOS
) -> DataFrame:
    """Randomly split the measurements into train, val and test with exact counts."""
    return splitting.split_by_count(
        read_input(spark, data_dir, "samples").select("row_id"), shares
    )


def split_approx(
    spark: SparkSession, data_dir: str, shares: Shares = DEFAULT_SPLIT_RATIOS
) -> DataFrame:
    """Randomly split the measurements with approximate counts, keeping assignments stable as rows are added."""
    return splitting.split_by_chance(
        read_input(spark, data_dir, "samples").select("row_id"), shares
    )


def epoch_batches(
    spark: SparkSession, data_dir: str, epochs: int = 3, size: int = BATCH_SIZE
) -> DataFrame:
    """Assign measurements to mini-batches, reshuffling training rows each epoch and ordering the rest by ID."""
    samples = read_input(spark, data_dir, "samples").select("row_id", "folder")
    batches = splitting.batches_per_epoch(
        samples, ["folder"], col("folder") == TRAINING, epochs, size
    )
    return batches.select("epoch", "row_id", "folder", "batch")


def prepare_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Label one feature set, split it 70/10/20, fit scalers on train and save the model-ready rows.

    Also writes the scalers, the rejected rows with their rejection reasons, and the shape of each split.
    """
    with scratch_scope(spark):
        return Experiment(spark, data_dir, output_dir, settings).save_prepared()


def prepare_delivered_lots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Build model-ready rows from array files: concatenate one feature set's archived lots, then split and scale."""
    settings = settings or Settings()
    labelled = lots.stack_lots(
        lots.catalog_archive(read_input(spark, data_dir, "array_files")),
        settings.feature_set,
    )
    with scratch_scope(spark):
        return Experiment(
            spark, data_dir, output_dir, settings, labelled
        ).save_prepared()


def prepared_split_summary(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Summarize every scaled column in each split, to check that the scalers generalize to val and test."""
    return datasets.split_summary(
        Experiment(spark, data_dir, settings=settings).dataset
    )


def prepared_box_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Save box plot statistics for the features and target in each split, before and after scaling."""
    return Experiment(spark, data_dir, output_dir, settings).save_box_report()


def prepared_density_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Save density curves per scaled feature and split, to compare distributions across splits."""
    return Experiment(spark, data_dir, output_dir, settings).save_density_report()
