"""Product recommendations based on purchases by customers with similar preferences.

Each preference group ranks the catalogue by the number of buyers in that group. A customer is
recommended their group's top-ranked products that they have not bought. Any product can be
recommended, but the cost scales with purchases rather than the customer-product cross join.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.models.tastes import NUM_PREFERENCE_CLUSTERS, cluster_by_preference
from tillbook.operators.filters import filter_dated_lines, filter_known_customers
from tillbook.operators.joins import salted_join
from tillbook.operators.ranking import top_k
from tillbook.operators.running import with_running_totals
from tillbook.schema import ARTICLE_KEYS, CUSTOMER_KEY
from tillbook.workspace import checkpoint


def recommend_products(lines: DataFrame, cutoff: date, count: int = 5) -> DataFrame:
    """Recommend ``count`` products that each known customer did not buy before ``cutoff``."""
    history = filter_known_customers(
        filter_dated_lines(lines).filter(F.to_date("date") < F.lit(cutoff))
    )
    owned = checkpoint(history.select(CUSTOMER_KEY, *ARTICLE_KEYS).distinct())
    return suggest_by_group(owned, checkpoint(cluster_by_preference(owned)), count)


def suggest_by_group(owned: DataFrame, groups: DataFrame, count: int) -> DataFrame:
    """Return each customer's top ``count`` unowned products, by group then overall buyer count.

    Args:
        owned: One row per customer and purchased product, checkpointed.
        groups: Each customer's group (``taste``) and number of ``products``, checkpointed.
        count: Recommendations per customer. Fewer are returned only if the catalogue is exhausted.
    """
    purchases = salted_join(
        owned, groups, [CUSTOMER_KEY], weight="products", spread_by=ARTICLE_KEYS
    )
    rankings = checkpoint(_rank_products_by_group(purchases, count))
    owned_ranks = salted_join(
        purchases,
        rankings,
        ["taste", *ARTICLE_KEYS],
        weight="votes",
        spread_by=[CUSTOMER_KEY],
    )
    top_ranks = _first_unowned_ranks(groups, owned_ranks, count)
    joined = salted_join(
        top_ranks,
        rankings,
        ["taste", "place"],
        weight="demand",
        spread_by=[CUSTOMER_KEY],
    )
    return joined.select(CUSTOMER_KEY, "position", *ARTICLE_KEYS)


def _rank_products_by_group(purchases: DataFrame, count: int) -> DataFrame:
    """Compute each product's rank (``place``) per group and an estimated ``demand`` per rank."""
    products = checkpoint(
        purchases.groupBy(*ARTICLE_KEYS).agg(
            F.count("*").alias("buyers"),
            F.array(
                *[
                    F.expr(f"count_if(taste = {n})")
                    for n in range(NUM_PREFERENCE_CLUSTERS)
                ]
            ).alias("poll"),
        )
    )
    group_counts = products.select(
        *ARTICLE_KEYS, "buyers", F.posexplode("poll").alias("taste", "votes")
    )
    # No group member owns a product with zero votes, so only the top ``count`` of those are needed.
    fallback = top_k(
        group_counts.filter("votes = 0"), ["taste"], "buyers", count, ARTICLE_KEYS
    )
    candidates = group_counts.filter("votes > 0").unionByName(fallback.drop("position"))
    order = [F.desc("votes"), F.desc("buyers"), *ARTICLE_KEYS]
    ranked = with_running_totals(
        candidates, order, {"places": F.lit(1), "votes": "votes"}, ["taste"]
    )
    return ranked.selectExpr(
        "taste",
        *ARTICLE_KEYS,
        "votes",
        "running_places AS place",
        "overall_votes DIV running_places AS demand",
    )


def _first_unowned_ranks(
    groups: DataFrame, owned_ranks: DataFrame, count: int
) -> DataFrame:
    """Return the ranks of each customer's top ``count`` unowned products, numbered by ``position``.

    These fall at the top of the ranking or just after an owned product, so no others are checked.
    """
    top_owned = owned_ranks.filter(F.col("place") <= F.col("products") + count)
    starts = top_owned.select(CUSTOMER_KEY, "taste", "place").union(
        groups.select(CUSTOMER_KEY, "taste", F.lit(0))
    )
    unowned = (
        starts.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(count))))
        .groupBy(CUSTOMER_KEY, "taste", (F.col("place") + F.col("step")).alias("place"))
        .agg(F.min("step").alias("step"))
        .filter("step > 0")
    )
    return top_k(
        unowned.withColumn("appeal", -F.col("place")),
        [CUSTOMER_KEY],
        "appeal",
        count,
        [],
    )
