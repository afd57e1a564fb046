"""Behavioural clustering of accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.operators.kmeans import Centroids, fit_centroids, nearest_centroid
from tillwork.sources.feeds import deduplicate_events, is_event_type
from tillwork.sources.scratch import materialize
from tillwork.sources.tables import load

FEATURE_EVENT_TYPES = ("view", "search", "cart", "purchase")
FEATURE_COLUMNS = tuple(f"log_{name}" for name in FEATURE_EVENT_TYPES)


def account_clusters(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Cluster accounts by their view, search, cart and purchase counts.

    k-means runs on log-transformed counts and is initialized from activity quantile buckets, so
    it is deterministic and never worse than those buckets. Many accounts have identical counts,
    so it is fitted on distinct points. Clusters are numbered in order of their minimum account ID.
    """
    events = load(spark, data_dir, "shop_events").filter(
        F.col("account_id").isNotNull()
    )
    event_counts = materialize(
        deduplicate_events(events, "account_id", "event_type")
        .groupBy("account_id")
        .agg(
            *(
                F.count_if(is_event_type(name)).alias(f"{name}_count")
                for name in FEATURE_EVENT_TYPES
            )
        ),
        "account-counts",
    )
    log_features = {
        f"log_{name}": F.log1p(f"{name}_count") for name in FEATURE_EVENT_TYPES
    }
    accounts = event_counts.withColumns(log_features)
    init_centroids = _initial_centroids(accounts, k)
    if not init_centroids:
        return event_counts.withColumn("cluster_no", F.lit(1))

    points = accounts.groupBy(*FEATURE_COLUMNS).agg(
        F.count("*").alias("accounts"), F.min("account_id").alias("first_account")
    )
    points = materialize(points, "account-points")
    cluster = nearest_centroid(
        FEATURE_COLUMNS,
        fit_centroids(points, FEATURE_COLUMNS, "accounts", init_centroids, k),
    )
    min_account_ids = (
        points.groupBy(cluster.alias("cluster")).agg(F.min("first_account")).collect()
    )
    sorted_clusters = [
        index for index, _ in sorted(min_account_ids, key=lambda row: row[1])
    ]
    cluster_no = F.array_position(F.lit(sorted_clusters), cluster).cast("int")
    return accounts.select(*event_counts.columns, cluster_no.alias("cluster_no"))


def _initial_centroids(accounts: DataFrame, k: int) -> Centroids:
    """Return the centroids of up to `k` approximate quantile buckets of overall activity."""
    activity = sum(map(F.col, FEATURE_COLUMNS))
    quantiles = [i / k for i in range(1, k + 1)]
    upper_bounds = (
        accounts.agg(F.percentile_approx(activity, quantiles)).first()[0] or ()
    )
    bucket = sum(((activity > bound).cast("int") for bound in upper_bounds), F.lit(0))
    bucket_means = accounts.groupBy(bucket.alias("band")).agg(
        F.array(*map(F.avg, FEATURE_COLUMNS))
    )
    return [centroid for _, centroid in sorted(bucket_means.collect())]
