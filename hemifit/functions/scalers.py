"""Forward and inverse transforms for fitted scalers.

Every normalization has the form ``(t(v) - center) / spread``, where ``t`` is the Yeo-Johnson transform
with exponent ``lam``, or the identity if ``lam`` is null.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expm1, lit, log1p, signum, struct, try_divide, when

from hemifit.functions.numeric import finite


def _branch_exponent(value: Column, lam: Column) -> Column:
    return when(value >= 0, lam).otherwise(2 - lam)


def yeo_johnson(value: Column, lam: Column) -> Column:
    """Apply the Yeo-Johnson power transform. Numerically stable for exponents close to 0 and 2."""
    exponent = _branch_exponent(value, lam)
    log_magnitude = log1p(F.abs(value))
    magnitude = when(exponent == 0, log_magnitude).otherwise(
        expm1(exponent * log_magnitude) / exponent
    )
    return signum(value) * magnitude


def inverse_yeo_johnson(value: Column, lam: Column) -> Column:
    """Invert the Yeo-Johnson transform. Return null if ``value`` is outside the transform's range."""
    exponent = _branch_exponent(value, lam)
    magnitude = F.abs(value)
    log_magnitude = when(exponent == 0, magnitude).otherwise(
        log1p(exponent * magnitude) / exponent
    )
    return signum(value) * expm1(log_magnitude)


def scale(value: Column, scaler: Column) -> Column:
    """Scale a value using a struct of ``center``, ``spread`` and ``lam``."""
    transformed = when(scaler["lam"].isNull(), value).otherwise(
        yeo_johnson(value, scaler["lam"])
    )
    return try_divide(transformed - scaler["center"], scaler["spread"])


def unscale(scaled: Column, scaler: Column) -> Column:
    """Convert a scaled value back to its original units, or return null if it has no inverse."""
    transformed = scaled * scaler["spread"] + scaler["center"]
    return when(scaler["lam"].isNull(), transformed).otherwise(
        inverse_yeo_johnson(transformed, scaler["lam"])
    )


def yeo_johnson_from_signed_logs(signed_logs: np.ndarray, lam: float) -> np.ndarray:
    """Apply the Yeo-Johnson transform to values given as ``sign(v) * ln(1 + |v|)``, for use in Python tasks."""
    exponent = np.where(signed_logs >= 0, lam, lam - 2)
    return np.divide(
        np.expm1(exponent * signed_logs),
        exponent,
        out=signed_logs.copy(),
        where=exponent != 0,
    )


@dataclass(frozen=True)
class Scaler:
    """Fitted scaler for one column. If there were no values to fit, ``center`` is None and the output is null."""

    center: float | None = None
    spread: float | None = None
    lam: float | None = None

    @property
    def is_fitted(self) -> bool:
        """Whether the parameters are finite and the spread is nonzero."""
        params = np.array([self.center, self.spread, self.lam or 0.0], dtype=float)
        return bool(np.isfinite(params).all()) and self.spread != 0

    def literal(self) -> Column:
        """Return the scaler's parameters as a struct literal."""
        return struct(
            *[
                lit(value).cast("double").alias(name)
                for name, value in asdict(self).items()
            ]
        )

    def apply(self, value: Column | str) -> Column:
        """Scale a value. Non-finite values become null."""
        transformed = (
            finite(value)
            if self.lam is None
            else yeo_johnson(finite(value), lit(self.lam))
        )
        return (transformed - lit(self.center)) / lit(self.spread)

    def invert(self, scaled: Column | str) -> Column:
        """Convert a scaled value back to its original units, or return null if it has no inverse."""
        return unscale(finite(scaled), self.literal())

    def apply_to_array(self, values: np.ndarray) -> np.ndarray:
        """Scale an array of finite values in a Python task. This is the NumPy equivalent of :meth:`apply`."""
        if self.lam is not None:
            values = yeo_johnson_from_signed_logs(
                np.sign(values) * np.log1p(np.abs(values)), self.lam
            )
        return (values - self.center) / self.spread
