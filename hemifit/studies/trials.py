"""Constants, keys and column expressions shared by the study and trial jobs."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, min_by, struct, when

from hemifit.functions.numeric import all_of, finite, is_finite, minutes_between
from hemifit.functions.randomness import stable_id

COMPLETE = "COMPLETE"
PRUNED = "PRUNED"
FAIL = "FAIL"
RUNNING = "RUNNING"
PARAMS = ("lr", "bs", "wd", "nhl", "nhu", "width", "dropout")
TEXT_PARAMS = ("width",)
NUMERIC_PARAMS = tuple(name for name in PARAMS if name not in TEXT_PARAMS)
LOG_PARAMS = ("lr", "wd")


@dataclass(frozen=True)
class StudyKey:
    """The natural key of a study: feature set, normalization and tuning iteration."""

    feature_set: str = "X4"
    normalization: str = "standardScaler"
    iteration: int = 4

    @property
    def name(self) -> str:
        """The study's name, such as ``X4Model_standardScaler_4``."""
        return f"{self.feature_set}Model_{self.normalization}_{self.iteration}"

    @property
    def new_id(self) -> int:
        """The deterministic id assigned to a study that is created rather than imported."""
        return stable_id(self.name)

    def matches(self) -> Column:
        """Return a predicate for rows of ``studies`` with this key."""
        return all_of(col(name) == value for name, value in asdict(self).items())


DEFAULT_STUDY = StudyKey()


def in_state(*states: str) -> Column:
    """Return a predicate for trials whose state exactly matches one of ``states``."""
    return col("state").isin(*states)


def is_finished() -> Column:
    """Return a predicate for trials in a terminal state."""
    return in_state(COMPLETE, PRUNED, FAIL)


def is_successful() -> Column:
    """Return a predicate for completed trials with a finite value. Only these are eligible as the best trial."""
    return in_state(COMPLETE) & is_finite("value")


def has_all_params() -> Column:
    """Return a predicate checking that all seven params are non-null and the numeric ones are finite."""
    numeric_params_valid = all_of(
        is_finite(col("params")[name].cast("double")) for name in NUMERIC_PARAMS
    )
    return numeric_params_valid & all_of(
        col("params")[name].isNotNull() for name in TEXT_PARAMS
    )


def duration() -> Column:
    """Return the trial duration in minutes."""
    return minutes_between("start_ts", "end_ts")


def best_trial() -> Column:
    """Aggregate to the successful trial with the lowest value (ties go to the lowest trial number), or null if none."""
    sort_key = when(is_successful(), struct("value", "trial_number", "trial_id"))
    return min_by(struct("trial_id", "trial_number", "value", "params"), sort_key)


def flatten(trials: DataFrame) -> DataFrame:
    """Expand the ``params`` struct into top-level columns and replace a non-finite ``value`` with null."""
    columns = ["params.*" if name == "params" else name for name in trials.columns]
    return trials.withColumn("value", finite("value")).select(*columns)
