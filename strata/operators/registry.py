"""Model search records and the model registry: best runs, champions, leaderboards.

"Best" is always an aggregate of a struct ordered by the ranking keys, which Spark
computes with partial aggregation instead of sorting every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FINISHED = "FINISHED"


def valid_r2(col: str) -> Column:
    c = F.col(col)
    return c.isNotNull() & ~F.isnan(c)


def finished_runs(runs: DataFrame) -> DataFrame:
    """Trials with status exactly FINISHED and a test R² that is neither NULL nor NaN."""
    return runs.where((F.col("status") == F.lit(FINISHED)) & valid_r2("testR2"))


def newest_experiment(runs: DataFrame) -> DataFrame:
    """One row: the experimentId created last; ties go to the larger id."""
    latest = F.max(F.struct("experimentCreatedAt", "experimentId"))
    return runs.agg(latest.alias("m")).select(F.col("m.experimentId").alias("experimentId")).where(
        F.col("experimentId").isNotNull()
    )


def best_runs(runs: DataFrame) -> DataFrame:
    """Per experiment, the finished trial with the highest test R²; ties to the smaller runId."""
    best = F.max(F.struct(F.col("testR2"), (-F.col("runId")).alias("neg_run"), F.col("candidate")))
    return finished_runs(runs).groupBy("experimentId").agg(best.alias("b")).select(
        "experimentId",
        (-F.col("b.neg_run")).alias("runId"),
        F.col("b.candidate").alias("candidate"),
        F.col("b.testR2").alias("testR2"),
    )


def best_run_of_newest(runs: DataFrame) -> DataFrame:
    """The challenger: the best finished trial of the newest search (zero or one row)."""
    # a global aggregate is exactly one row, so broadcasting it is bounded
    newest = F.broadcast(newest_experiment(runs))
    return best_runs(runs.join(newest, "experimentId", "left_semi"))


def current_champion(versions: DataFrame) -> DataFrame:
    """Zero or one row: the promoted version registered last (ties to the larger version)."""
    latest = F.max(F.struct("registeredAt", "version", "r2", "modelPath", "candidate"))
    return (
        versions.where(F.col("promoted"))
        .agg(latest.alias("c"))
        .select(
            F.col("c.version").alias("championVersion"),
            F.col("c.r2").alias("championR2"),
            F.col("c.modelPath").alias("championPath"),
            F.col("c.candidate").alias("championCandidate"),
        )
        .where(F.col("championVersion").isNotNull())
    )


def promote(challenger_r2: Column, champion_r2: Column) -> Column:
    """Promote when there is no usable champion score or the challenger is at least as good."""
    return champion_r2.isNull() | F.isnan(champion_r2) | (challenger_r2 >= champion_r2)


def champion_gate(runs: DataFrame, versions: DataFrame) -> DataFrame:
    """Challenger of the newest search against the current champion's recorded R²."""
    challenger = best_run_of_newest(runs).select("runId", F.col("testR2").alias("challengerR2"), F.lit(1).alias("k"))
    champion = current_champion(versions).select("championVersion", "championR2", F.lit(1).alias("k"))
    # both sides hold at most one row
    joined = challenger.join(F.broadcast(champion), "k", "left")
    return joined.select(
        "runId",
        "challengerR2",
        "championVersion",
        "championR2",
        promote(F.col("challengerR2"), F.col("championR2")).alias("promoted"),
    )


def champion_history(versions: DataFrame) -> DataFrame:
    """Per version, the champion right after it was registered.

    The registry holds one row per registered model, a count that grows with
    training runs rather than with trip data, so one ordered window suffices.
    """
    order = Window.orderBy("registeredAt", "version").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    champ = F.last(F.when(F.col("promoted"), F.col("version")), ignorenulls=True).over(order)
    return versions.select("version", "registeredAt", "promoted", champ.alias("championVersion"))


def experiment_leaderboard(runs: DataFrame) -> DataFrame:
    """Finished trials ranked per search by test R² (best first, ties to the smaller runId)."""
    per_search = Window.partitionBy("experimentId")
    order = per_search.orderBy(F.desc("testR2"), F.asc("runId"))
    return finished_runs(runs).select(
        "experimentId",
        "runId",
        "candidate",
        "testR2",
        F.row_number().over(order).cast("int").alias("rank"),
        F.count(F.lit(1)).over(per_search).alias("finishedTrials"),
    )


def champion_at(rows: DataFrame, versions: DataFrame, time_col: str = "landedAt") -> DataFrame:
    """``rows`` with the version, candidate and R² of the model that was champion at ``time_col``.

    A promoted version reigns until the next one is registered; of versions registered
    at the same time the largest counts.  Reigns are laid out by day, so a row meets
    only those of its own day, and rows before the first promotion get NULLs.
    """
    last = F.timestamp_micros(F.lit(rows.agg(F.unix_micros(F.max(time_col))).first()[0]).cast("long"))
    order = Window.orderBy("registeredAt", "version")  # the registry: one row per registered model
    until = F.lead("registeredAt").over(order)
    reigns = versions.where("promoted").select("version", "candidate", "r2", F.col("registeredAt").alias("since"), until.alias("until"))
    reigns = reigns.where("until is null or since < until").where(F.col("since") <= last)
    last_day = F.to_date(F.least(F.coalesce("until", last), last))
    by_day = reigns.select("*", F.explode(F.sequence(F.to_date("since"), last_day)).alias("day"))
    time = F.col(time_col)
    reigning = (F.to_date(time) == F.col("day")) & (time >= F.col("since")) & (F.col("until").isNull() | (time < F.col("until")))
    return rows.join(by_day, reigning, "left").select(
        *[rows[c] for c in rows.columns],
        by_day["version"].alias("championVersion"),
        by_day["candidate"].alias("championCandidate"),
        by_day["r2"].alias("championR2"),
    )
