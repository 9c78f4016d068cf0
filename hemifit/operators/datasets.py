"""Build split and scaled training datasets from feature matrices and a target vector."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    mode,
    transform,
    when,
)

from hemifit.functions.naming import TARGET, feature_names
from hemifit.functions.numeric import all_finite, finite, is_finite
from hemifit.functions.randomness import DEFAULT_SEED, portable_digest
from hemifit.functions.scalers import Scaler
from hemifit.operators import scaling
from hemifit.operators.distributions import density_curves
from hemifit.operators.joins import cross_join_variants
from hemifit.operators.profiling import box_statistics, summary_statistics
from hemifit.operators.quantiles import QUARTILES
from hemifit.operators.reshape import melt, array_to_columns
from hemifit.operators.splitting import (
    DEFAULT_SPLIT_RATIOS,
    Shares,
    assign_splits_by_key,
)
from hemifit.session import create_small_dataframe
from hemifit.sources.workspace import materialize

logger = logging.getLogger(__name__)

# The number of features in each of the standard feature sets.
FEATURE_WIDTHS = {"X1": 17, "X2": 10, "X3": 3, "X4": 4}
MAX_DENSITY_FEATURES = 10
DENSITY_SCHEMA = (
    "split string, feature string, point int, grid_value double, density double"
)


def align_features_with_target(
    features_df: DataFrame, target_df: DataFrame
) -> DataFrame:
    """Full outer join each feature set with the target on ``row_id``; ``side`` shows which inputs had the row."""
    feature_sets_df = features_df.select("feature_set").distinct()
    set_targets_df = cross_join_variants(
        target_df, feature_sets_df, "row_id"
    ).withColumn("has_target", lit(True))
    side = (
        when(col("features").isNull(), "target_only")
        .when(col("has_target"), "both")
        .otherwise("features_only")
    )
    cleaned_features = transform("features", lambda value: finite(value))
    return features_df.join(set_targets_df, ["feature_set", "row_id"], "full").select(
        "feature_set",
        "row_id",
        side.alias("side"),
        when(all_finite("features"), col("features"))
        .otherwise(cleaned_features)
        .alias("features"),
        finite(TARGET).alias(TARGET),
    )


def label(features_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Left join the target to the feature rows on ``row_id``; unmatched rows get a null target."""
    return features_df.join(target_df.select("row_id", TARGET), "row_id", "left")


def with_digest(df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``digest``, a portable hash used as the split key so that other tools can reproduce the test split."""
    return df.withColumn("digest", portable_digest(seed, "row_id"))


def _with_rejection_reason(labelled_df: DataFrame) -> DataFrame:
    """Add the feature count ``n_inputs`` and a rejection ``reason``, which is null for valid rows."""
    reason = (
        when(isnull("features"), "no_features")
        .when(~all_finite("features"), "feature_not_finite")
        .when(isnull(TARGET), "no_target")
        .when(~is_finite(TARGET), "target_not_finite")
    )
    return labelled_df.withColumns(
        {"n_inputs": array_size("features"), "reason": reason}
    )


def split_all_sets(features_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the valid rows with a ``split``, assigned independently per feature set and width ``n_inputs``."""
    valid_df = (
        _with_rejection_reason(label(features_df, target_df))
        .filter(isnull("reason"))
        .drop("reason")
    )
    return assign_splits_by_key(
        materialize(with_digest(valid_df)), "digest", ["feature_set", "n_inputs"]
    ).drop("digest")


@dataclass(frozen=True)
class Dataset:
    """A single feature set with split assignments and scalers fitted on the train split.

    ``rows`` has ``row_id``, ``split``, one column per feature and the target, all in original units.
    """

    feature_set: str
    normalization: str
    features: tuple[str, ...]
    rows: DataFrame
    fit: DataFrame
    scalers: dict[str, Scaler]

    @classmethod
    def fitted(cls, df: DataFrame, feature_set: str, normalization: str) -> Dataset:
        """Build a dataset from rows that are already split, fitting the scalers on the train split."""
        features = tuple(
            name for name in df.columns if name not in ("row_id", "split", TARGET)
        )
        columns = [*features, TARGET]
        scaler_params_df = scaling.fit_columns(
            df.filter(col("split") == "train"), columns, normalization
        )
        fit_df = df.sparkSession.createDataFrame(scaler_params_df.toArrow())
        return cls(
            feature_set,
            normalization,
            features,
            df,
            fit_df,
            scaling.load_scalers(fit_df, columns),
        )

    @classmethod
    def from_arrays(
        cls, split_df: DataFrame, feature_set: str, width: int, normalization: str
    ) -> Dataset:
        """Select one feature set from rows with the :func:`split_all_sets` output schema and fit its scalers."""
        feature_set_df = split_df.filter(
            (col("feature_set") == feature_set) & (col("n_inputs") == width)
        )
        feature_cols = array_to_columns("features", feature_names(feature_set, width))
        return cls.fitted(
            feature_set_df.select("row_id", "split", *feature_cols, TARGET),
            feature_set,
            normalization,
        )

    @property
    def x_scalers(self) -> tuple[Scaler, ...]:
        """The feature scalers, in feature order."""
        return tuple(self.scalers[name] for name in self.features)

    @property
    def y_scaler(self) -> Scaler:
        """The target scaler."""
        return self.scalers[TARGET]

    @property
    def has_train_rows(self) -> bool:
        """Whether the train split had any rows to fit the scalers on."""
        return self.y_scaler.is_fitted

    def split(self, name: str) -> DataFrame:
        """Return the rows of one split, in original units."""
        return self.rows.filter(col("split") == name)

    def scaled(self) -> DataFrame:
        """Return all rows in scaled units."""
        return scaling.apply_scalers(self.rows, self.scalers)

    def model_ready(self) -> DataFrame:
        """Return all rows scaled and cast to single precision, or no rows if the train split is empty."""
        float_df = self.scaled().withColumns(
            {name: col(name).cast("float") for name in self.scalers}
        )
        return float_df.filter(lit(self.has_train_rows))


def prepare(
    labelled_df: DataFrame,
    feature_set: str,
    normalization: str,
    width: int | None = None,
    split_ratios: Shares = DEFAULT_SPLIT_RATIOS,
    seed: int = DEFAULT_SEED,
) -> tuple[Dataset, DataFrame]:
    """Split one labelled feature set and fit its scalers; ``width`` defaults to the most common feature count.

    Returns the dataset and the rejected rows with their ``reason``.
    """
    scaling.validate_normalization(normalization)
    df = materialize(
        with_digest(
            _with_rejection_reason(
                labelled_df.filter(col("feature_set") == feature_set)
            ),
            seed,
        )
    )
    width = width or _infer_feature_width(df, feature_set)
    checked_df = df.withColumn(
        "reason", when(col("n_inputs") != width, "wrong_width").otherwise(col("reason"))
    )
    split_df = assign_splits_by_key(
        checked_df.filter(isnull("reason")), "digest", ["feature_set"], split_ratios
    )
    rejected_df = checked_df.filter(isnotnull("reason")).drop("n_inputs", "digest")
    return Dataset.from_arrays(split_df, feature_set, width, normalization), rejected_df


def _infer_feature_width(df: DataFrame, feature_set: str) -> int:
    width = df.agg(mode("n_inputs", deterministic=True)).first()[0]
    if not width:
        raise ValueError(
            f"Feature set {feature_set!r} has no rows; the standard sets are {', '.join(FEATURE_WIDTHS)}"
        )
    return width


def split_shapes(dataset: Dataset) -> DataFrame:
    """Return the row, feature and total column counts of each split."""
    counts_df = dataset.rows.groupBy("split").agg(count("*").alias("n_rows"))
    n_features = len(dataset.features)
    return counts_df.withColumns(
        {"n_features": lit(n_features), "n_columns": lit(n_features + 1)}
    )


def split_summary(dataset: Dataset) -> DataFrame:
    """Compute the count, mean, population standard deviation and range of each scaled column per split."""
    long_df = melt(dataset.scaled(), ["split"], list(dataset.scalers))
    return summary_statistics(long_df, ["split", "column_name"]).drop(
        "n_missing", "std"
    )


def box_report(dataset: Dataset) -> DataFrame:
    """Compute box plot statistics per column, split and ``form`` ('raw' or 'scaled')."""
    keys = ["split", "column_name"]
    columns = list(dataset.scalers)
    stat_names = [*QUARTILES, "whisker_low", "whisker_high"]
    raw_df = materialize(
        box_statistics(melt(dataset.rows, ["split"], columns), keys, few_groups=True)
    )
    if any(scaler.lam is not None for scaler in dataset.scalers.values()):
        scaled_df = box_statistics(
            melt(dataset.scaled(), ["split"], columns), keys, few_groups=True
        )
    else:
        # Linear scaling does not change which values are outliers, so scale the raw statistics directly.
        scaled_stats = {
            name: (col(name) - col("center")) / col("spread") for name in stat_names
        }
        scaled_df = raw_df.join(
            dataset.fit.drop("n"), "column_name", "left"
        ).withColumns(scaled_stats)

    def select_report_columns(stats_df: DataFrame, form: str) -> DataFrame:
        return stats_df.select(
            *keys, lit(form).alias("form"), "n", *stat_names, "n_outliers"
        )

    return select_report_columns(raw_df, "raw").unionByName(
        select_report_columns(scaled_df, "scaled")
    )


def density_report(dataset: Dataset) -> DataFrame:
    """Compute density curves per scaled feature and split; empty if there are too many features to plot."""
    if len(dataset.features) > MAX_DENSITY_FEATURES:
        logger.warning(
            "Skipping the density curves of %s: it has over %d features",
            dataset.feature_set,
            MAX_DENSITY_FEATURES,
        )
        return create_small_dataframe(dataset.rows.sparkSession, [], DENSITY_SCHEMA)
    curves_df = density_curves(
        melt(dataset.scaled(), ["split"], dataset.features), ["split", "column_name"]
    )
    return curves_df.select(
        "split", col("column_name").alias("feature"), "point", "grid_value", "density"
    )
