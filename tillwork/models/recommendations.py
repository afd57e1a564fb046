"""Product recommendations per account, based on groups of co-visited products.

Groups are learned by label propagation on the bipartite account-product graph. A candidate's
score is the fraction of the account's products that are in its group, times its own share of
that group's visitors, plus a small global popularity term. The result is the exact top k by that
score over all candidates, computed without generating product pairs or cross joining accounts
with the catalogue.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.times import timestamp_ntz_literal
from tillwork.operators.lookup import lookup
from tillwork.operators.ranking import top_k
from tillwork.operators.slices import SlicedWindow, key_sum, running_sum
from tillwork.sources.scratch import materialize
from tillwork.sources.tables import load

# Number of label propagation iterations. Few labels change after the third.
NUM_ITERATIONS = 3
POPULARITY_WEIGHT = 0.1


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2024, 3, 11),
    k: int = 10,
) -> DataFrame:
    """Recommend `k` unvisited products to each account, using events before `cutoff`.

    `place` is the rank by descending `score`. Later events never affect the result, so they can
    be used as a holdout set.
    """
    events = load(spark, data_dir, "shop_events").filter(
        F.col("event_ts") < timestamp_ntz_literal(cutoff)
    )
    visits = materialize(
        events.select("account_id", "product_id").dropna().distinct(), "visits"
    )
    return recommend(visits, cluster_products(visits), k)


def cluster_products(
    visits: DataFrame, num_iterations: int = NUM_ITERATIONS
) -> DataFrame:
    """Return each `product_id` with its `visitors` count and `group` label (a product ID).

    Each account's initial label is its min-hash product, which similar accounts tend to share.
    Products and accounts are then alternately assigned to the group most overrepresented in their
    visits relative to its size. This prevents a bestseller or a shared account from collapsing
    all groups into one.
    """
    total_visits = visits.count()
    initial_group = F.min_by("product_id", F.xxhash64("product_id")).alias("group")
    accounts = visits.groupBy("account_id").agg(
        initial_group, F.count("*").alias("size")
    )
    products = _assign_groups(visits, "product_id", accounts, total_visits)
    for _ in range(num_iterations - 1):
        accounts = _assign_groups(visits, "account_id", products, total_visits)
        products = _assign_groups(visits, "product_id", accounts, total_visits)
    return products.withColumnRenamed("size", "visitors")


def recommend(visits: DataFrame, product_groups: DataFrame, k: int) -> DataFrame:
    """Return each account's top `k` products among those visited only by other accounts.

    Within a group the score increases with popularity, so if an account has visited n products
    there, only the n + k most popular are candidates. The same bound applies to the full catalogue.
    """
    # Rank each product twice: within its group and across the full catalogue.
    ranking_scopes = F.explode(
        F.array(F.struct("group"), F.struct(F.lit(None).alias("group")))
    )
    scoped = product_groups.withColumn("chart", ranking_scopes).withColumn(
        "obscurity", -F.col("visitors")
    )
    window = SlicedWindow(["chart"], ["obscurity", "product_id"], like=scoped)
    ranked = window.apply(
        scoped, rank=running_sum(F.lit(1)), all_visitors=key_sum("visitors")
    )
    visitor_share = (F.col("visitors") / F.col("all_visitors")).alias("appeal")
    ranked = ranked.select("chart", "rank", "product_id", "visitors", visitor_share)

    visit_counts = (
        lookup(visits, scoped, "product_id").groupBy("account_id", "chart").count()
    )
    account_totals = visits.groupBy("account_id").agg(F.count("*").alias("size"))
    candidate_ranks = visit_counts.join(account_totals, "account_id").select(
        "account_id",
        "chart",
        F.when(F.isnotnull("chart.group"), F.col("count") / F.col("size")).alias(
            "share"
        ),
        F.explode(F.sequence(F.lit(1), F.col("count") + k)).alias("rank"),
    )
    popularity = POPULARITY_WEIGHT * F.col("visitors") / visits.count()
    score = F.coalesce(F.col("share") * F.col("appeal"), F.lit(0.0)) + popularity
    scored = (
        lookup(candidate_ranks, ranked, "chart", "rank", how="inner")
        .groupBy("account_id", "product_id")
        .agg(F.max(score).alias("score"))
        .join(visits, ["account_id", "product_id"], "left_anti")
    )
    top_products = top_k(
        scored, ["account_id"], [F.desc("score"), F.asc("product_id")], k
    )
    return top_products.select("account_id", "place", "product_id", "score")


def _assign_groups(
    visits: DataFrame, id_col: str, neighbours: DataFrame, total_visits: int
) -> DataFrame:
    """Assign each `id_col` a `group` from its neighbours' labels, with its visit count as `size`."""
    group_volumes = neighbours.groupBy("group").agg(F.sum("size").alias("volume"))
    labelled = lookup(neighbours.drop("size"), group_volumes, "group")
    votes = (
        lookup(visits, labelled, neighbours.columns[0])
        .groupBy(id_col, "group", "volume")
        .count()
    )
    best_group = F.max(
        F.struct(_log_likelihood_ratio(total_visits), F.xxhash64("group"), "group")
    )["group"]
    assignments = votes.groupBy(id_col).agg(
        best_group.alias("group"), F.sum("count").alias("size")
    )
    return materialize(assignments, "groups")


def _log_likelihood_ratio(total_visits: int) -> Column:
    """Return the negative log probability that `count` visits fall in a group by chance."""
    return F.col("count") * F.log(total_visits / F.col("volume"))
