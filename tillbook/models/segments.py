"""Customer segmentation by share of spend per category."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import total
from tillbook.operators.filters import has_rows, filter_known_customers
from tillbook.schema import CUSTOMER_KEY
from tillbook.settings import Settings
from tillbook.workspace import checkpoint


def spending_profiles(lines: DataFrame, settings: Settings) -> DataFrame:
    """Compute each known customer's ``total_value`` and category shares, excluding returns."""
    category_totals = [
        total("totalAmount", F.col("category") == name) for name in settings.categories
    ]
    customers = (
        filter_known_customers(lines.filter("totalAmount > 0"))
        .groupBy(CUSTOMER_KEY)
        .agg(
            F.sum("totalAmount").alias("total_value"),
            F.array(*category_totals).alias("profile"),
        )
    )
    shares = F.expr("transform(profile, spent -> double(spent) / double(total_value))")
    return customers.withColumn("profile", shares)


def customer_segments(
    lines: DataFrame, settings: Settings, num_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster the spending profiles with k-means.

    ``distance`` is the squared distance from the mean profile of the customer's ``segment``.
    """
    profiles = checkpoint(spending_profiles(lines, settings))
    features = profiles.withColumn("features", array_to_vector("profile"))
    if has_rows(profiles):
        # The default block solver fails when there are fewer distinct profiles than segments.
        k_means = KMeans(k=num_segments, maxIter=40, tol=1e-3, seed=seed, solver="row")
        predictions = k_means.fit(features).transform(features)
    else:
        predictions = features.withColumn("prediction", F.lit(0))

    mean_shares = [
        F.avg(F.get("profile", index)) for index in range(len(settings.categories))
    ]
    centroids = predictions.groupBy("prediction").agg(
        F.array(*mean_shares).alias("mean")
    )
    squared_diffs = F.zip_with(
        "profile", "mean", lambda share, mean: F.pow(share - mean, 2)
    )
    # There is one centroid per segment, so the broadcast is tiny.
    return predictions.join(F.broadcast(centroids), "prediction").select(
        CUSTOMER_KEY,
        "total_value",
        (F.col("prediction") + 1).cast("long").alias("segment"),
        F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x).alias(
            "distance"
        ),
    )
