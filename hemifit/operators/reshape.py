"""Reshaping between wide format, array columns and long format."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    inline,
    lit,
    map_from_entries,
    posexplode,
    struct,
    try_element_at,
)

from hemifit.functions.numeric import finite, indices


def melt(
    df: DataFrame, id_columns: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Unpivot numeric columns into ``column_name`` and ``value``, replacing non-finite values with null."""
    long_df = df.unpivot(list(id_columns), list(value_columns), "column_name", "value")
    return long_df.withColumn("value", finite(col("value").cast("double")))


def melt_array(df: DataFrame, id_columns: Sequence[str], array_col: str) -> DataFrame:
    """Explode an array column into ``pos`` and ``value``, replacing non-finite values with null."""
    return df.select(
        *id_columns, posexplode(array_col).alias("pos", "value")
    ).withColumn("value", finite("value"))


def explode_entries(entries: Iterable[Mapping[str, object]]) -> Column:
    """Build a generator for ``select`` that emits one row per entry. Values may be columns or literals."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in entry.items()])
        for entry in entries
    ]
    return inline(array(*structs))


def array_to_columns(array_col: str, names: Sequence[str]) -> list[Column]:
    """Extract the leading elements of an array column as separate named columns."""
    return [get(array_col, position).alias(name) for position, name in enumerate(names)]


def fill_series(
    sparse_df: DataFrame,
    keys: Sequence[str],
    index_col: str,
    value_col: str,
    length: Column | int,
) -> DataFrame:
    """Densify each group to one row per index in 0..length-1, filling missing values with zero."""
    value_by_index = map_from_entries(
        collect_list(struct(col(index_col).cast("int"), value_col))
    ).alias("_known")
    dense_df = (
        sparse_df.groupBy(*keys)
        .agg(value_by_index)
        .withColumn(index_col, explode(indices(length)))
    )
    filled = coalesce(try_element_at("_known", col(index_col)), lit(0))
    return dense_df.select(*keys, index_col, filled.alias(value_col))
