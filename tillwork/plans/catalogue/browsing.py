"""Reports on how shoppers navigate the catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.times import interval_literal
from tillwork.operators.page_rank import page_rank
from tillwork.operators.slices import SlicedWindow, lead
from tillwork.plans.traffic.journeys import SESSION_GAP
from tillwork.sources.feeds import deduplicate_events, is_event_type
from tillwork.sources.scratch import materialize
from tillwork.sources.tables import load


def product_page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each viewed product's centrality using PageRank over page transitions.

    A transition is two consecutive views of different products by one device within 30 minutes.
    Transitions are weighted by frequency. Every `rank_score` is within 0.1% of its exact value.
    """
    columns = ["device_id", "product_id", "event_ts"]
    views = (
        load(spark, data_dir, "shop_events")
        .filter(is_event_type("view"))
        .dropna(subset=columns)
    )
    view_pairs = SlicedWindow(
        ["device_id"], ["event_ts", "event_id"], like=views
    ).apply(
        deduplicate_events(views, *columns),
        next_ts=lead("event_ts"),
        next_id=lead("product_id"),
    )
    within_gap = F.col("next_ts") <= F.col("event_ts") + interval_literal(SESSION_GAP)
    target = F.when(within_gap, F.nullif("next_id", "product_id")).alias("target")
    transitions = view_pairs.groupBy(F.col("product_id").alias("source"), target)
    transitions = materialize(transitions.agg(F.count("*").alias("weight")), "moves")
    ranks = page_rank(
        transitions.select(F.col("source").alias("node")), transitions.dropna()
    )
    return ranks.toDF("product_id", "moves_in", "moves_out", "rank_score")
