"""End-to-end refresh: format, feature and training stages, resumable after a stop.

Each stage writes its table, then appends a completion record (stage, rows,
landing folder) to a stage log. A rerun reads the log and skips every stage
already complete for that landing folder; a stage starts only after the
stages it reads are complete, and stages that read only the landing tables
run side by side. Errors propagate and leave no completion
record, so the failed stage runs again next time.
"""

from __future__ import annotations

from collections.abc import Callable
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcela.plans import features as FE
from parcela.plans import formatting as FMT
from parcela.plans import presets as P
from parcela.plans import training as TR
from parcela.session import workspace
from parcela.sources.zones import stored_table, zone_read

STAGE_LOG = "_stage_log"


def _feature_stage(spark: SparkSession, landing: str, root: str) -> DataFrame:
    return FE.features_from_zone(spark, root)


def _training_stage(spark: SparkSession, landing: str, root: str) -> DataFrame:
    features = zone_read(spark, root, FE.EXPLOITATION_ZONE, FE.FEATURE_COLLECTION)
    return TR.publish(spark, TR.train(features), root)


# Stages in order, each with the stages it reads.
STAGES: list[tuple[str, Callable[[SparkSession, str, str], DataFrame], list[str]]] = [
    ("format_listings", FMT.run_format_listings, []),
    ("format_income", FMT.run_format_income, []),
    ("format_incidents", FMT.run_format_incidents, []),
    ("format_lookups", FMT.run_format_lookups, []),
    ("feature_table", _feature_stage, ["format_listings", "format_income", "format_incidents"]),
    ("train_and_select", _training_stage, ["feature_table"]),
]


def completed(spark: SparkSession, root: str, landing: str) -> dict[str, int]:
    log = stored_table(spark, f"{root}/{STAGE_LOG}")
    if log is None:
        return {}
    rows = log.where(F.col("landing") == landing).groupBy("stage").agg(F.max("rows").alias("rows")).collect()
    return {r["stage"]: int(r["rows"]) for r in rows}


def waves() -> list[list[str]]:
    """Stages grouped so that each group only reads stages of earlier groups."""
    placed: dict[str, int] = {}
    for stage, _, needs in STAGES:
        placed[stage] = 1 + max((placed[n] for n in needs), default=-1)
    return [[s for s, _, _ in STAGES if placed[s] == w] for w in range(max(placed.values()) + 1)]


def run_refresh(spark: SparkSession, landing: str, root: str, stop_after: str | None = None) -> DataFrame:
    """Runs the stages not yet complete, a wave of independent stages at a time.

    Stages of one wave are submitted together from threads. ``stop_after`` ends
    the run after the wave holding that stage (as a stop would).
    """
    done = completed(spark, root, landing)
    jobs = {stage: run for stage, run, _ in STAGES}

    def run_stage(stage: str) -> tuple[str, int]:
        rows = jobs[stage](spark, landing, root).count()
        # each stage appends to its own folder, so concurrent stages never share a commit folder
        record = spark.createDataFrame([(rows, landing)], "rows bigint, landing string")
        record.write.mode("append").parquet(f"{root}/{STAGE_LOG}/stage={stage}")
        return stage, rows

    for wave in waves():
        todo = [s for s in wave if s not in done]
        if todo:
            with ThreadPool(len(todo)) as pool:
                done.update(pool.map(run_stage, todo))
        if stop_after in wave:
            break
    order = [s for s, _, _ in STAGES]
    return spark.createDataFrame([(s, done[s]) for s in order if s in done], "stage string, rows bigint")


def end_to_end_refresh(spark: SparkSession, landing: str) -> DataFrame:
    """All stages for a landing folder, one row per stage with its rows.

    The run's folder belongs to the landing files as they are: after a stop the
    next call goes on from the first unfinished stage, and new files start a new run.
    """
    return run_refresh(spark, landing, workspace(spark, "refresh", P.landing_state(spark, landing)))
