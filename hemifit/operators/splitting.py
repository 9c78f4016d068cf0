"""Reproducible shuffles, train/val/test splits and mini-batches of rows that have a unique ``row_id``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    expr,
    lit,
    shiftright,
    substring,
    when,
)

from hemifit.functions.numeric import indices
from hemifit.functions.randomness import DEFAULT_SEED, random_key, uniform
from hemifit.operators.joins import attach
from hemifit.operators.ordering import Order, with_position, with_random_position
from hemifit.operators.quantiles import values_at_ranks
from hemifit.session import run_concurrently, union_all

BATCH_SIZE = 64
# Number of leading bits of the random key used to bin rows when locating exact split boundaries.
BIN_BITS = 12


def _to_fraction(ratio: float) -> Fraction:
    return Fraction(ratio).limit_denominator(10**6)


def _floor_fraction_of(count: Column, ratio: Fraction) -> Column:
    return call_function("div", count * ratio.numerator, lit(ratio.denominator))


@dataclass(frozen=True)
class Shares:
    """Training and validation split ratios. The remaining rows form the test split."""

    train: float = 0.7
    val: float = 0.1

    def __post_init__(self) -> None:
        if (
            not (self.train >= 0 and self.val >= 0)
            or _to_fraction(self.train) + _to_fraction(self.val) > 1
        ):
            raise ValueError(
                f"Shares must not be negative or add up to more than 1: {self}"
            )

    def sizes(self, n_rows: Column) -> tuple[Column, Column]:
        """Return the train and val row counts, rounded down. Val is computed from the rows left after train."""
        train = _to_fraction(self.train)
        val = _to_fraction(self.val)
        n_train = _floor_fraction_of(n_rows, train)
        return n_train, _floor_fraction_of(
            n_rows - n_train, val / (1 - train) if val else val
        )


DEFAULT_SPLIT_RATIOS = Shares()


def _split_name(split_key: Column, val_start: Column, test_start: Column) -> Column:
    """Map a key to its split name. A null boundary is treated as beyond the last row."""
    return (
        when(split_key >= test_start, "test")
        .when(split_key >= val_start, "val")
        .otherwise("train")
    )


def shuffle(rows: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``pos``, the row's zero-based position in a random order that depends only on the seed and row IDs."""
    return with_random_position(rows, [], ["row_id"], seed)


def split_by_count(
    rows: DataFrame, shares: Shares = DEFAULT_SPLIT_RATIOS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``split`` with exact counts, equivalent to slicing the output of :func:`shuffle` with the same seed."""
    return assign_splits_by_key(
        rows.withColumn("_draw", random_key(seed, "row_id")), "_draw", [], shares
    ).drop("_draw")


def assign_splits_by_key(
    rows: DataFrame,
    order_col: str,
    keys: Sequence[str],
    shares: Shares = DEFAULT_SPLIT_RATIOS,
) -> DataFrame:
    """Add ``split`` with exact counts per group, ordered by a column of random 64-bit keys or hex digests.

    Only the two boundary values are computed. The rows themselves are neither sorted nor shuffled.
    """
    n_train, n_val = shares.sizes(col("n"))
    ranks = {"_val_from": n_train, "_test_from": n_train + n_val}
    is_digest = dict(rows.dtypes)[order_col] == "string"
    bin_expr = (
        substring("value", 1, BIN_BITS // 4)
        if is_digest
        else shiftright("value", 64 - BIN_BITS)
    )
    boundaries = values_at_ranks(
        rows.select(*keys, col(order_col).alias("value")), keys, bin_expr, ranks
    ).drop("n")
    if keys:
        rows = attach(rows, boundaries, keys)
    else:
        boundary_row = boundaries.first() or dict.fromkeys(ranks)
        rows = rows.withColumns({name: lit(boundary_row[name]) for name in ranks})
    return rows.withColumn("split", _split_name(*map(col, [order_col, *ranks]))).drop(
        *ranks
    )


def split_by_chance(
    rows: DataFrame, shares: Shares = DEFAULT_SPLIT_RATIOS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``split`` based only on the seed and ``row_id``, so assignments stay stable as the table grows."""
    split = _split_name(
        uniform(seed, "row_id"), lit(shares.train), lit(shares.train + shares.val)
    )
    return rows.withColumn("split", split)


def with_batch(
    rows: DataFrame, keys: Sequence[str], order: Order, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Add a zero-based ``batch`` index within each group, following ``order``. The last batch may be smaller."""
    batch_index = _batch_at_position(batch_size)
    return with_position(rows, keys, order, name="batch").withColumn(
        "batch", batch_index
    )


def _batch_at_position(batch_size: int) -> Column:
    if batch_size < 1:
        raise ValueError(f"The batch size must be at least 1, not {batch_size}")
    return expr(f"batch div {batch_size}")


def batches_per_epoch(
    rows: DataFrame,
    keys: Sequence[str],
    should_shuffle: Column,
    epochs: int,
    batch_size: int = BATCH_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return one row per ``epoch`` and input row, with its ``batch`` index within its group.

    Rows matching ``should_shuffle`` get a new random order in each epoch; the others stay in ``row_id`` order.
    """
    batch_index = _batch_at_position(batch_size)
    epoch_index = explode(indices(epochs))

    def assign_random_positions() -> DataFrame:
        epoch_rows = rows.filter(should_shuffle).withColumn("epoch", epoch_index)
        return with_random_position(
            epoch_rows, ["epoch", *keys], ["epoch", "row_id"], seed, name="batch"
        )

    def assign_positions_by_id() -> DataFrame:
        indexed = with_position(
            rows.filter(~should_shuffle.eqNullSafe(True)),
            keys,
            ["row_id"],
            name="batch",
        )
        return indexed.withColumn("epoch", epoch_index)

    indexed = union_all(
        run_concurrently(
            rows.sparkSession, [assign_random_positions, assign_positions_by_id]
        )
    )
    return indexed.withColumns({"epoch": col("epoch") + 1, "batch": batch_index})
