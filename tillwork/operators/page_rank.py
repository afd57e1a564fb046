"""Weighted PageRank with a guaranteed error bound."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillwork.functions.numbers import sum_or_zero
from tillwork.operators.lookup import lookup
from tillwork.sources.scratch import materialize, workspace


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return each `node` with its `weight_in`, `weight_out` and `score`. The scores sum to 1.

    `edges` has a `source`, a `target` and a positive `weight`. A dangling node (one with no
    outgoing edges) distributes its score evenly across all nodes. `nodes` may contain duplicates.

    `tolerance` bounds the relative error of every score. All scores are proportional to the base
    score that each node gets regardless of edges. So once no score changes by more than a given
    fraction of the base score, the relative error is at most twice that fraction, for any graph.

    Both joins in an iteration are sort-merge joins. A broadcast would collect a row per node or
    edge in one process on every iteration.
    """
    node_weights = (
        nodes.select("node", F.lit(0).alias("weight_in"), F.lit(0).alias("weight_out"))
        .union(edges.select("target", "weight", F.lit(0)))
        .union(edges.select("source", F.lit(0), "weight"))
    )
    weight_sums = (F.sum(name).alias(name) for name in ("weight_in", "weight_out"))
    is_dangling = F.col("weight_out") == 0
    with workspace(nodes.sparkSession, "page-rank") as checkpoint:
        degrees = checkpoint(node_weights.groupBy("node").agg(*weight_sums))
        node_count, dangling_count = degrees.agg(
            F.count("*"), F.count_if(is_dangling)
        ).first()
        scores = degrees.withColumn("score", F.lit(1 / max(node_count, 1)))
        dangling_mass, converged = dangling_count / max(node_count, 1), not node_count
        while not converged:
            base_score = (1 - damping + damping * dangling_mass) / node_count
            unit_score = (F.col("score") / F.col("weight_out")).alias("per_unit")
            sources = scores.filter(~is_dangling).select(
                F.col("node").alias("source"), unit_score
            )
            contributions = (
                lookup(edges, sources.hint("merge"), "source", how="inner")
                .groupBy(F.col("target").alias("node"))
                .agg(F.sum(F.col("weight") * F.col("per_unit")).alias("received"))
            )
            new_score = base_score + damping * F.coalesce("received", F.lit(0))
            joined = scores.join(contributions.hint("merge"), "node", "left").observe(
                observation := Observation(),
                F.max(F.abs(new_score - F.col("score"))).alias("move"),
                sum_or_zero(F.when(is_dangling, new_score)).alias("stranded"),
            )
            scores = checkpoint(
                joined.select(*degrees.columns, new_score.alias("score"))
            )
            dangling_mass = observation.get["stranded"]
            converged = observation.get["move"] <= base_score * tolerance / (
                2 + tolerance
            )
        return materialize(scores, "page-rank")
