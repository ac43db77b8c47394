"""Customer clustering by product preference.

Implicit-feedback ALS (Hu, Koren and Volinsky, 2008) learns latent factors for each customer from
the full purchase history, and k-means clusters the normalised factor vectors. Both run on the
executors; only the cluster centroids are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.filters import has_rows
from tillbook.operators.joins import salted_join
from tillbook.operators.running import with_position
from tillbook.schema import ARTICLE_KEYS, CUSTOMER_KEY
from tillbook.workspace import checkpoint

NUM_PREFERENCE_CLUSTERS = 24

_ALS_PARAMS = {"rank": 16, "maxIter": 10, "alpha": 10.0, "regParam": 1.0, "seed": 1}
_CLUSTERING_ITERATIONS = 15


def cluster_by_preference(purchases: DataFrame) -> DataFrame:
    """Return each customer's ``taste`` (cluster ID) and number of ``products``.

    Cluster IDs are less than ``NUM_PREFERENCE_CLUSTERS``.

    Args:
        purchases: One row per customer and product. It is read three times, so it should be
            checkpointed.
    """
    customers = _index_keys(purchases, [CUSTOMER_KEY], "user", "products")
    single_cluster = customers.selectExpr(CUSTOMER_KEY, "0L AS taste", "products")
    if not has_rows(customers):
        return single_cluster
    products = _index_keys(purchases, ARTICLE_KEYS, "item", "buyers")
    indexed = salted_join(
        purchases, customers, [CUSTOMER_KEY], weight="products", spread_by=ARTICLE_KEYS
    )
    indexed = salted_join(
        indexed, products, ARTICLE_KEYS, weight="buyers", spread_by=["user"]
    )

    num_blocks = purchases.sparkSession.sparkContext.defaultParallelism
    als = ALS(
        implicitPrefs=True,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        **_ALS_PARAMS,
    )
    factors = als.fit(
        indexed.select("user", "item", F.lit(1.0).alias("rating"))
    ).userFactors
    vectors = factors.select(
        F.col("id").alias("user"), array_to_vector("features").alias("vector")
    )
    unit_vectors = checkpoint(
        Normalizer(inputCol="vector", outputCol="features").transform(vectors)
    )
    # Spark's k-means fails when k exceeds the number of distinct points.
    num_clusters = min(
        unit_vectors.select("features").distinct().count(), NUM_PREFERENCE_CLUSTERS
    )
    if num_clusters < 2:
        return single_cluster
    model = KMeans(k=num_clusters, maxIter=_CLUSTERING_ITERATIONS, seed=1).fit(
        unit_vectors
    )
    predictions = customers.join(model.transform(unit_vectors), "user")
    return predictions.selectExpr(
        CUSTOMER_KEY, "bigint(prediction) AS taste", "products"
    )


def _index_keys(
    purchases: DataFrame, keys: Sequence[str], index_col: str, count_col: str
) -> DataFrame:
    key_counts = purchases.groupBy(*keys).agg(F.count("*").alias(count_col))
    return checkpoint(
        with_position(key_counts, keys).withColumnRenamed("position", index_col)
    )
