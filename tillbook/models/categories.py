"""Classify products that match no category rule, using only their brand and name."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.categories import category_label
from tillbook.functions.text import strip
from tillbook.models.holdout import TRAIN, split_by_id
from tillbook.operators.joins import salted_join
from tillbook.schema import ARTICLE_KEYS
from tillbook.settings import Settings
from tillbook.workspace import checkpoint

UNLABELLED = "unlabelled"

_NUM_HASH_FEATURES = 1 << 17
_SMOOTHING = 0.002


def labelled_products(raw: DataFrame, settings: Settings) -> DataFrame:
    """Return each product with its most frequent label as ``known_category``, and its ``split``.

    Products with the same name share a split, so a misspelt brand cannot leak a test product into
    the training set.
    """
    label = category_label("category", settings.category_rules)
    label_counts = (
        raw.filter("brand <> '' AND name <> ''")
        .groupBy(*ARTICLE_KEYS, label.alias("label"))
        .agg(F.count("*").alias("rows"), F.min("row_id").alias("first_row"))
    )
    rank_key = F.when(F.isnotnull("label"), F.struct(-F.col("rows"), "label"))
    products = checkpoint(
        label_counts.groupBy(*ARTICLE_KEYS).agg(
            F.min(rank_key)["label"].alias("known_category"),
            F.min("first_row").alias("first_row"),
        )
    )
    name_splits = checkpoint(
        products.groupBy("name").agg(
            split_by_id(F.min("first_row")).alias("split"), F.count("*").alias("brands")
        )
    )
    split = F.when(F.isnull("known_category"), UNLABELLED).otherwise(F.col("split"))
    joined = salted_join(
        products, name_splits, ["name"], weight="brands", spread_by=["brand"]
    )
    return joined.select(*ARTICLE_KEYS, "known_category", split.alias("split"))


def predict_category(raw: DataFrame, settings: Settings) -> DataFrame:
    """Fit naive Bayes on the training split and add a ``predicted_category`` to every product."""
    products = labelled_products(raw, settings)
    is_train = F.col("split") == TRAIN
    train_categories = products.filter(is_train).select("known_category").distinct()
    labels = sorted(row.known_category for row in train_categories.collect())
    if not labels:
        return products.withColumn("predicted_category", F.lit(None).cast("string"))

    features_df = _with_features(products)
    label_index = F.array_position(F.lit(labels), F.col("known_category")) - 1
    train_df = features_df.filter(is_train).withColumn("label", label_index)
    model = NaiveBayes(smoothing=_SMOOTHING).fit(train_df)
    predicted = F.get(F.lit(labels), F.col("prediction").cast("int")).alias(
        "predicted_category"
    )
    return model.transform(features_df).select(*products.columns, predicted)


def _with_features(products: DataFrame) -> DataFrame:
    """Hash name tokens and the full brand, L2-normalised so long names carry no extra weight."""
    words = F.regexp_extract_all(F.lower("name"), F.lit(r"(?U)\w+"), 0)
    brand = F.concat(F.lit("brand:"), F.lower(strip("brand")))
    tokens = products.withColumn("tokens", F.array_append(words, brand))
    hasher = HashingTF(
        numFeatures=_NUM_HASH_FEATURES, binary=True, inputCol="tokens", outputCol="seen"
    )
    return Normalizer(inputCol="seen", outputCol="features").transform(
        hasher.transform(tokens)
    )
