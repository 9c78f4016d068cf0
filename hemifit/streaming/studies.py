"""Streaming jobs for epoch reports and trial updates from tuning workers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, when

from hemifit.sources.tables import KeyedTable
from hemifit.sources.workspace import materialize
from hemifit.streaming.runner import LiveTable, start_foreach_batch
from hemifit.studies import histories, summaries
from hemifit.studies.store import StudyStore, winning_updates
from hemifit.studies.trials import PARAMS

# Groups a study's trials by store bucket; ``part`` is the bucket id.
STUDY_PART_KEYS = ["study_id", "part"]


def start_trials_stream(
    reports: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Maintain one row per trial with its latest and best loss, first epoch to reach the target, and divergence.

    State is one small row per epoch range (``stretch``). Only trials with an updated range are re-aggregated.
    """
    spark = reports.sparkSession
    range_stats = histories.stretches(reports)
    range_table = KeyedTable(
        spark, f"{folder}/stretches", range_stats.schema, keys=["trial_id", "stretch"]
    )
    progress_table = KeyedTable(
        spark,
        f"{folder}/table",
        histories.progress(range_stats).schema,
        keys=["trial_id"],
    )

    def upsert_batch(batch: DataFrame, _: int) -> None:
        batch = materialize(batch)
        range_table.upsert(batch)
        progress_table.upsert(
            histories.progress(
                range_table.read(near=batch).join(batch, "trial_id", "left_semi")
            )
        )

    return LiveTable(
        start_foreach_batch(range_stats, folder, interval, upsert_batch),
        progress_table.read,
    )


def _tally(study_buckets: DataFrame, trials: DataFrame) -> DataFrame:
    return summaries.standings(study_buckets, trials, STUDY_PART_KEYS).drop(*PARAMS)


def _aggregate_study_totals(subtotals: DataFrame) -> DataFrame:
    counts = [
        F.sum(name).alias(name) for name in subtotals.columns if name.startswith("n_")
    ]
    best = F.min(
        when(isnotnull("best_value"), struct("best_value", "best_trial_number"))
    )
    return (
        subtotals.groupBy("study_id")
        .agg(*counts, best.alias("best"))
        .select("*", "best.*")
        .drop("best")
    )


def start_studies_stream(
    updates: DataFrame, store: StudyStore, folder: str, interval: str | None = None
) -> LiveTable:
    """Upsert trial updates into the store and maintain each study's trial counts and best trial.

    State is the highest-precedence update per trial, so late and duplicate updates need no special handling.
    The store is scanned in full once, at startup. Each micro-batch reads only the buckets containing its trials,
    recomputes the affected per-bucket subtotals, and rolls up the stored subtotals of the affected studies.
    """
    spark = updates.sparkSession
    bucket = store.trial_bucket()
    stored_trials = store.trials().withColumn("part", bucket)
    initial_subtotals = _tally(
        stored_trials.select(*STUDY_PART_KEYS).distinct(), stored_trials
    )
    subtotals = KeyedTable(
        spark, f"{folder}/tallies", initial_subtotals.schema, keys=STUDY_PART_KEYS
    )
    status = KeyedTable(
        spark,
        f"{folder}/table",
        _aggregate_study_totals(initial_subtotals).schema,
        keys=["study_id"],
    )
    subtotals.replace(initial_subtotals)
    status.replace(_aggregate_study_totals(subtotals.read()))

    def upsert_batch(batch: DataFrame, _: int) -> None:
        changes = store.effective_changes(batch).drop("action")
        incoming = changes.drop("update_id").withColumn("part", bucket)
        existing = store.trials(near=changes).withColumn("part", bucket)
        affected = materialize(
            incoming.unionByName(existing.join(incoming, "trial_id", "left_semi"))
            .select(*STUDY_PART_KEYS)
            .distinct()
        )
        merged = existing.join(incoming, "trial_id", "left_anti").unionByName(incoming)
        subtotals.upsert(_tally(affected, merged))
        status.upsert(
            _aggregate_study_totals(
                subtotals.read(near=affected).join(affected, "study_id", "left_semi")
            )
        )
        store.put_trials(changes)

    query = start_foreach_batch(
        winning_updates(updates), folder, interval, upsert_batch
    )
    return LiveTable(
        query, lambda: status.read().filter(col("n_trials") > 0).drop("n_trials")
    )
