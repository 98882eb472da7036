"""Store clustering by category mix, so that each store can be compared with its peers.

K-means is implemented with DataFrame joins on sparse category shares, so it uses every category and
scales to any number of stores and categories.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    bool_or,
    col,
    collect_set,
    count,
    lit,
    sqrt,
    struct,
    when,
)

from tillhouse.functions.money import sum_if
from tillhouse.sources.scratch import materialize

# Reassign a store only if another centroid is closer by this much, so floating-point error cannot cause oscillation.
REASSIGNMENT_TOLERANCE = 1e-6


def compute_category_shares(silver: DataFrame) -> DataFrame:
    """Return the `orders` per store and category, and their `share` of the store's `order_count`."""
    counts = (
        silver.where("store_id IS NOT NULL")
        .groupBy("store_id", "category")
        .agg(count("*").alias("orders"))
    )
    order_counts = counts.groupBy("store_id").agg(F.sum("orders").alias("order_count"))
    return counts.join(order_counts, "store_id").withColumn(
        "share", col("orders") / col("order_count")
    )


def _with_centroid_distances(
    category_shares: DataFrame, assignments: DataFrame, num_clusters: int
) -> DataFrame:
    """Compute each store's `distances` to every cluster centroid; null for an empty cluster.

    Since |x - m|^2 = |m|^2 + sum(x * (x - 2m)), only the categories that a store sells need a row.
    """
    assigned_shares = category_shares.join(assignments, "store_id")
    cluster_sizes = dict(assignments.groupBy("cluster_id").count().collect())
    share, mean = col("share"), col("means")

    def mean_share(cluster_id: int) -> Column:
        return sum_if(col("cluster_id") == cluster_id, share) / lit(
            cluster_sizes.get(cluster_id)
        )

    # Materialize so that Spark can split a skewed category (one that all stores sell) in the join below.
    centroids = materialize(
        assigned_shares.groupBy("category").agg(
            array(*map(mean_share, range(num_clusters))).alias("means")
        )
    )
    squared_norms = centroids.agg(
        *(F.sum(mean[cluster_id] ** 2) for cluster_id in range(num_clusters))
    ).first()

    def centroid_distance(cluster_id: int) -> Column:
        squared_distance = lit(squared_norms[cluster_id]) + F.sum(
            share * (share - 2 * mean[cluster_id])
        )
        return sqrt(F.abs(F.round(squared_distance, 14)))

    return (
        assigned_shares.join(centroids, "category")
        .groupBy("store_id", "order_count", "cluster_id")
        .agg(array(*map(centroid_distance, range(num_clusters))).alias("distances"))
    )


def cluster_stores(silver: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each store's cluster and the Euclidean distance from its category shares to the centroid.

    All stores start in one cluster. Each iteration reassigns them to the nearest centroid and seeds one
    empty cluster with the store farthest from any centroid. That choice is weighted by order volume, since
    a tiny store's shares are mostly noise. Each reassignment lowers the total squared distance, so the
    loop converges.
    """
    category_shares = materialize(compute_category_shares(silver))
    assignments = category_shares.select(
        "store_id", lit(0).alias("cluster_id")
    ).distinct()

    current_cluster = col("cluster_id")
    current_distance = col("distances")[current_cluster]
    min_distance = array_min("distances")
    is_misassigned = min_distance < current_distance - REASSIGNMENT_TOLERANCE
    seed_score = F.round(min_distance * sqrt("order_count"), 9)
    while True:
        stores = materialize(
            _with_centroid_distances(category_shares, assignments, num_clusters)
        )
        any_misassigned, used_clusters, seed_store_id = stores.agg(
            bool_or(is_misassigned),
            collect_set(current_cluster),
            F.max(
                when(
                    min_distance > REASSIGNMENT_TOLERANCE,
                    struct(seed_score, "store_id"),
                )
            )["store_id"],
        ).first()
        empty_clusters = sorted(set(range(num_clusters)) - set(used_clusters))
        new_cluster = when(
            is_misassigned, array_position("distances", min_distance) - 1
        ).otherwise(current_cluster)
        if empty_clusters and seed_store_id is not None:
            new_cluster = when(
                col("store_id") == seed_store_id, empty_clusters[0]
            ).otherwise(new_cluster)
        elif not any_misassigned:
            return stores.select(
                "store_id",
                "order_count",
                "cluster_id",
                current_distance.alias("distance"),
            )
        assignments = stores.select(
            "store_id", new_cluster.cast("int").alias("cluster_id")
        )
