"""Visits to the upgrade page and the upgrades that follow them, paired as the events stream in.

Events may come in any order and none is dropped as late, so what a visit waits for is not kept in the stream's memory. Each micro-batch stores its
visits and submissions, and pairs its new visits with all submissions, and stored visits with its new submissions. It reads only the stored
rows of its own period. A visit may so be answered more than once; the earliest answer is the final one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload import schemas
from starload.operators.guards import value_range, within
from starload.operators.sequences import as_of
from starload.streaming.sinks import BATCH, read_maintained, run_until_caught_up, write_batch

VISIT, SUBMISSION = "Upgrade", "Submit Upgrade"
LONGEST_WAIT_MS = 3_600_000
_STEPS = schemas.struct_type("member_id bigint, ts bigint, submitted boolean")
_ANSWERS = schemas.struct_type("member_id bigint, visit_ts bigint, submit_ts bigint")


def first_submissions(visits: DataFrame, submissions: DataFrame, longest_wait_ms: int = LONGEST_WAIT_MS) -> DataFrame:
    """Each visit with the member's first submission from then on, NULL if there is none in time."""
    # The first one after a moment is the latest one before it when time runs backwards.
    back = [rows.select("member_id", (-F.col("ts")).alias("back")) for rows in (visits, submissions)]
    found = as_of(*back, ["member_id"], ["back"], [], "next")
    submitted = -F.col("next.back")
    return found.select(
        "member_id", (-F.col("back")).alias("visit_ts"), F.when(submitted + F.col("back") <= longest_wait_ms, submitted).alias("submit_ts")
    )


def stream_upgrade_conversions(stream: DataFrame, out: str, checkpoint: str, longest_wait_ms: int = LONGEST_WAIT_MS) -> None:
    """Pair all visits and submissions available now; call again to go on after new data or a restart."""
    steps = stream.where(F.col("member_id").isNotNull() & F.col("ts").isNotNull() & F.col("page").isin(VISIT, SUBMISSION))
    steps = steps.select("member_id", "ts", (F.col("page") == SUBMISSION).alias("submitted"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.distinct(), f"{out}/steps", batch_id)
        stored = read_maintained(batch.sparkSession, f"{out}/steps", _STEPS)
        new = stored.where(F.col(BATCH) == batch_id)
        bounds = value_range(new, "ts")
        period = bounds and (bounds[0] - longest_wait_ms, bounds[1] + longest_wait_ms)
        near = within(stored.where(F.col(BATCH) <= batch_id), "ts", period)
        answers = first_submissions(new.where("NOT submitted"), near.where("submitted"), longest_wait_ms)
        earlier = near.where((F.col(BATCH) < batch_id) & ~F.col("submitted"))
        late_answers = first_submissions(earlier, new.where("submitted"), longest_wait_ms).where("submit_ts IS NOT NULL")
        write_batch(answers.union(late_answers), f"{out}/answers", batch_id)

    run_until_caught_up(steps, handle, checkpoint)


def upgrade_conversions_result(spark: SparkSession, out: str) -> DataFrame:
    """One row per visit with ``submit_ts``, the member's first submission within the longest wait, or NULL."""
    answers = read_maintained(spark, f"{out}/answers", _ANSWERS)
    return answers.groupBy("member_id", "visit_ts").agg(F.min("submit_ts").alias("submit_ts"))
