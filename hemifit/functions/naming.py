"""Column naming for feature matrices, which have no header."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, concat, get, lit, when

TARGET = "f_1"
FACTOR = "ufac"
ANGLE_FEATURES = ("zen", "azi", FACTOR)
VECTOR_FEATURES = ("x", "y", "z", FACTOR)
GENERIC_PREFIX = "sph_"

# A matrix uses the first layout that matches its column count or whose tag appears in its name.
NAMED_LAYOUTS = {"X3": ANGLE_FEATURES, "X4": VECTOR_FEATURES}


def feature_names(source: str, width: int) -> list[str]:
    """Return the names of a matrix's ``width`` columns. ``source`` is its file path or feature set name."""
    matching_layouts = (
        names
        for tag, names in NAMED_LAYOUTS.items()
        if width == len(names) or tag in source
    )
    layout_names = next(matching_layouts, ())
    if width < len(layout_names):
        raise ValueError(
            f"{source} needs the columns {', '.join(layout_names)} but has only {width}"
        )
    return [
        *layout_names,
        *(
            f"{GENERIC_PREFIX}{position}"
            for position in range(len(layout_names), width)
        ),
    ]


def layout_feature_names(source: Column, width: Column) -> Column:
    """Return the leading column names from the matching layout, or an empty array if no layout matches."""
    cases = [
        when((width == len(names)) | source.contains(tag), lit(list(names)))
        for tag, names in NAMED_LAYOUTS.items()
    ]
    return coalesce(*cases, array().cast("array<string>"))


def feature_name(source: Column, width: Column, position: Column) -> Column:
    """Return the name of the column at the zero-based ``position``."""
    generic_name = concat(lit(GENERIC_PREFIX), position.cast("string"))
    return coalesce(get(layout_feature_names(source, width), position), generic_name)
