"""Cluster customers into peer groups by their revenue share per product category.

Revenue mixes and centroids are stored sparsely, one row per category, to support any number of
categories.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    from_json,
    lit,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from marginscope.columns import CUSTOMER_ID, MONEY_TOTAL_TYPE
from marginscope.operators.joins import join_lookup, lookup_as_literals
from marginscope.operators.running import running_totals
from marginscope.sources.files import create_literal_df, read_parquet, write_parquet
from marginscope.sources.scratch import materialize

DEFAULT_NUM_GROUPS = 6

_CATEGORY = "product_category"


def category_revenue(lines: DataFrame) -> DataFrame:
    """Return each product category's ``share`` of each customer's ``net_revenue``."""
    sales = lines.dropna(subset=[CUSTOMER_ID, _CATEGORY]).where("net_revenue > 0")
    per_category = sales.groupBy(CUSTOMER_ID, _CATEGORY)
    revenue = materialize(per_category.agg(F.expr("sum(net_revenue) AS revenue")))
    total = F.expr(f"cast(sum(revenue) AS {MONEY_TOTAL_TYPE}) AS net_revenue")
    shares = join_lookup(
        revenue, revenue.groupBy(CUSTOMER_ID).agg(total), [CUSTOMER_ID]
    ).selectExpr(
        CUSTOMER_ID,
        "net_revenue",
        _CATEGORY,
        "double(revenue) / double(net_revenue) AS share",
    )
    return materialize(shares)


@dataclass(frozen=True)
class PeerGroups:
    """Peer group model. ``centres`` has one row per ``cluster`` and category with nonzero ``share``."""

    centres: DataFrame

    @classmethod
    def learn(
        cls, revenue: DataFrame, num_groups: int = DEFAULT_NUM_GROUPS, seed: int = 1
    ) -> PeerGroups:
        """Fit k-means to :func:`category_revenue`, filling all ``num_groups`` if the data allows."""
        if revenue.isEmpty():
            return cls(revenue.select(lit(0).alias("cluster"), _CATEGORY, "share"))
        centroids = _fit_k_means(revenue, num_groups, seed)
        # K-means can leave a cluster empty. Reseed it with the customer farthest from its centroid.
        while True:
            nearest = _with_squared_distances(revenue, centroids).selectExpr(
                CUSTOMER_ID, "array_min(gaps) AS best"
            )
            farthest = F.expr(f"max(struct(best.gap, {CUSTOMER_ID})) AS worst")
            nonempty_clusters = sorted(
                nearest.groupBy("best.cluster").agg(farthest).collect()
            )
            cluster_id = (
                array_position(
                    lit([row.cluster for row in nonempty_clusters]), col("cluster")
                )
                - 1
            )
            centroids = centroids.withColumn("cluster", cluster_id.cast("int")).where(
                "cluster >= 0"
            )
            max_squared_distance, customer_id = max(
                row.worst for row in nonempty_clusters
            )
            if len(nonempty_clusters) == num_groups or max_squared_distance == 0:
                return cls(centroids)
            seed_mix = revenue.where(col(CUSTOMER_ID) == customer_id)
            new_centroid = seed_mix.select(
                lit(len(nonempty_clusters)), _CATEGORY, "share"
            )
            centroids = materialize(centroids.union(new_centroid))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PeerGroups:
        """Load peer groups written by :meth:`save`."""
        return cls(read_parquet(spark, path))

    def save(self, path: str) -> None:
        """Write the centroids as a Parquet table."""
        write_parquet(self.centres, path)

    def assign(self, revenue: DataFrame) -> DataFrame:
        """Assign each customer a ``cluster`` and a ``distance`` from the mean of its members."""
        nearest = F.expr("array_min(gaps).cluster AS cluster")
        assignments = materialize(
            _with_squared_distances(revenue, self.centres).select(CUSTOMER_ID, nearest)
        )
        totals = (
            join_lookup(revenue, assignments, [CUSTOMER_ID])
            .groupBy("cluster", _CATEGORY)
            .sum("share")
        )
        with_counts = lookup_as_literals(
            totals, assignments.groupBy("cluster").count(), ["cluster"]
        )
        means = materialize(
            with_counts.selectExpr(
                "cluster", _CATEGORY, "`sum(share)` / count AS share"
            )
        )
        distance_sql = (
            "sqrt(filter(gaps, to -> to.cluster = cluster)[0].gap) AS distance"
        )
        assigned = _with_squared_distances(revenue, means).join(
            assignments, CUSTOMER_ID
        )
        return assigned.selectExpr(CUSTOMER_ID, "net_revenue", "cluster", distance_sql)


def _fit_k_means(revenue: DataFrame, num_groups: int, seed: int) -> DataFrame:
    categories = revenue.select(_CATEGORY, lit(1).alias("one")).distinct()
    numbered = running_totals(categories, [], [_CATEGORY], {"place": "one"})
    category_index = materialize(numbered.selectExpr(_CATEGORY, "place - 1 AS place"))
    entries = F.expr("sort_array(collect_list(struct(place, share))) AS entries")
    mixes = (
        join_lookup(revenue, category_index, [_CATEGORY])
        .groupBy(CUSTOMER_ID)
        .agg(entries)
    )
    # Spark SQL has no sparse vector constructor, but it can parse one from its fields as JSON.
    fields = f"struct(0 type, {category_index.count()} size, entries.place indices, entries.share `values`)"
    schema = StructType().add("features", VectorUDT())
    vectors = from_json(to_json(struct(F.expr(fields).alias("features"))), schema)
    kmeans = KMeans(k=num_groups, seed=seed, maxIter=100)
    model = kmeans.fit(materialize(mixes.select(vectors["features"].alias("features"))))
    rows = [
        (cluster, index, share)
        for cluster, centroid in enumerate(
            sorted(c.tolist() for c in model.clusterCenters())
        )
        for index, share in enumerate(centroid)
        if share
    ]
    centroids = create_literal_df(
        revenue.sparkSession, rows, "cluster int, place int, share double"
    )
    return materialize(
        centroids.join(category_index, "place").select("cluster", _CATEGORY, "share")
    )


def _with_squared_distances(revenue: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return one row per customer, with its squared distance to each centroid in ``gaps``."""
    by_cluster = F.expr(
        "map_from_entries(collect_list(struct(cluster, share))) AS centres"
    )
    joined = join_lookup(
        revenue, centroids.groupBy(_CATEGORY).agg(by_cluster), [_CATEGORY]
    )
    # Sort the terms so that identical mixes produce identical floating-point sums.
    comparator = "(one, other) -> if(one.category < other.category, -1, 1)"
    terms = f"array_sort(collect_list(struct({_CATEGORY} category, share, centres)), {comparator})"
    mixes = joined.groupBy(CUSTOMER_ID, "net_revenue").agg(F.expr(f"{terms} AS terms"))

    def build_distance_sql(
        cluster: int, num_categories: int, squared_norm: float
    ) -> str:
        centroid_share = f"nvl(term.centres[{cluster}], 0)"
        present_distance, overlap_squared_norm, overlap_count = (
            f"aggregate(terms, 0D, (total, term) -> total + {expr})"
            for expr in (
                f"pow(term.share - {centroid_share}, 2)",
                f"pow({centroid_share}, 2)",
                f"sign({centroid_share})",
            )
        )
        absent_distance = f"if({overlap_count} = {num_categories}, 0, greatest({squared_norm!r}D - {overlap_squared_norm}, 0))"
        return f"struct({present_distance} + {absent_distance} AS gap, {cluster} AS cluster)"

    centroid_stats = (
        centroids.groupBy("cluster")
        .agg(count("*"), F.expr("sum(share * share)"))
        .collect()
    )
    distances = F.expr(
        f"array({', '.join(build_distance_sql(*row) for row in centroid_stats)})"
    )
    return mixes.withColumn(
        "gaps", distances.cast("array<struct<gap double, cluster int>>")
    )
