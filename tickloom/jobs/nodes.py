"""Batch jobs over a stored heartbeat log."""

import uuid

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tickloom.analytics import death_risk
from tickloom.analytics.death_risk import HORIZON
from tickloom.functions.clock import period_start
from tickloom.operators.liveness import NODE_KEY
from tickloom.operators.ticks import closing_tick
from tickloom.session import materialize
from tickloom.sinks.journal import Journal, Snapshot
from tickloom.sources.tables import read_table


def score_death_risk(
    spark: SparkSession, *, heartbeats: str, output: str, held_out_ticks: int = 35
) -> Snapshot:
    """Train on all but the last ``held_out_ticks``, then publish holdout ``risks`` and ``quality`` metrics.

    The model is saved to the path recorded in ``marks["model"]`` and reloaded from there for scoring.
    """
    heartbeats_df = read_table(spark, heartbeats, "heartbeats")
    last_tick = closing_tick(heartbeats_df)
    cutoff_tick = last_tick - held_out_ticks
    examples_df = materialize(death_risk.build_labelled_examples(heartbeats_df))
    tick = col("tick_no")
    journal = Journal(spark, output)
    with journal.entry() as entry:
        model_path = entry.marks["model"] = f"{output}/model-{uuid.uuid4().hex}"
        # Avoid label leakage: train only on examples whose outcome is also known before the cutoff.
        death_risk.fit(examples_df.filter(tick + HORIZON <= cutoff_tick)).save(
            model_path
        )
        model = LogisticRegressionModel.load(model_path)
        holdout_df = examples_df.filter(tick.between(cutoff_tick, last_tick - HORIZON))
        scored_df = death_risk.predict_risk(model, holdout_df)
        entry.replace(
            "risks",
            scored_df.select(*NODE_KEY, period_start(tick).alias("tick"), "risk"),
        )
        entry.replace("quality", death_risk.evaluate_model(model, holdout_df))
    return journal.snapshot()
