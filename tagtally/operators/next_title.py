"""Where viewers go next: titles ranked in the graph of consecutive completions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.functions.parse import utc_date
from tagtally.operators.sequence import with_previous
from tagtally.plans.tables import publish


def completion_steps(state: DataFrame) -> DataFrame:
    """How often a user's next completed title after ``src`` was ``dst``: src, dst, n. ``state`` is read twice."""
    done = state.where("status = 'Completed'").select("user_id", "anime_id", "updated_at")
    pairs = with_previous(done, ["user_id"], ["updated_at", "anime_id"], [], utc_date("updated_at")).where("prev_anime_id IS NOT NULL")
    return pairs.groupBy(F.col("prev_anime_id").alias("src"), F.col("anime_id").alias("dst")).agg(F.count("*").alias("n"))


def long_run_shares(steps: DataFrame, follow: float = 0.85, tolerance: float = 1e-5, steps_a_job: int = 4) -> DataFrame:
    """Rank the nodes of a stored table of weighted ``steps`` (src, dst, n): node, n_in, n_out, score; the scores sum to the nodes.

    A visitor follows a step out of a node with chance ``follow``, by the steps'
    weights, and else goes anywhere; from a node without steps the visitor always
    goes anywhere. What goes anywhere is the same for all nodes, so it is left out of
    the iteration ``x = 1 + follow * (inflow of x)`` and given back by scaling at the
    end. After each job the scores are scaled so that in- and outflow balance, which
    leaves only the quickly fading part of the error. It ends when no score changes
    by more than ``tolerance`` of itself in one step.
    """
    spark = steps.sparkSession
    ends = F.explode(F.array(F.struct(F.col("dst").alias("node"), F.col("n").alias("n_in"), F.lit(0).cast("long").alias("n_out")),
                             F.struct(F.col("src").alias("node"), F.lit(0).cast("long").alias("n_in"), F.col("n").alias("n_out")))).alias("end")
    nodes = publish(spark, steps.select(ends).groupBy("end.node").agg(F.sum("end.n_in").alias("n_in"), F.sum("end.n_out").alias("n_out")), "nodes")
    out = nodes.select(F.col("node").alias("src"), "n_out")
    shares = publish(spark, steps.join(out, "src").select("src", "dst", (F.col("n") / F.col("n_out")).alias("share")), "shares")
    scores = nodes.select("node", F.lit(1 / (1 - follow)).alias("score"))
    while True:
        for _ in range(steps_a_job):
            inflow = shares.join(scores.withColumnRenamed("node", "src"), "src").groupBy(F.col("dst").alias("node")).agg(
                F.sum(F.col("share") * F.col("score")).alias("inflow"))
            scores = scores.join(inflow, "node", "left").select(
                "node", (1 + follow * F.coalesce("inflow", F.lit(0.0))).alias("score"), F.col("score").alias("before"))
        scores = publish(spark, scores, "scores")
        n, total, before, change = scores.agg(F.count("*"), F.sum("score"), F.sum("before"), F.max(F.abs(F.col("score") - F.col("before")) / F.col("score"))).first()
        if not n or change <= tolerance:
            break
        # With x scaled by s, the next sum is n + s * (total - n); both agree for this s.
        scores = scores.select("node", (F.col("score") * F.lit(n / (before - (total - n)) * before / total)).alias("score"))
    scale = n / total if n else 1.0
    return nodes.join(scores, "node").select("node", "n_in", "n_out", (F.col("score") * scale).alias("score"))
