"""Product analytics on staged sales: SCD Type 2 history, entity resolution and category imputation."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    log,
    log1p,
    max_by,
    regexp_extract_all,
    size,
    struct,
    translate,
    trim,
    when,
)

from tallyhouse.functions.sales import DEFAULT_TEXT, is_known_date, is_known_id
from tallyhouse.models.dimensions import PRODUCT_ATTRIBUTES
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.history import build_scd2_history
from tallyhouse.operators.incremental import get_latest_per_key
from tallyhouse.operators.joins import as_of_join
from tallyhouse.sources.scratch import materialize


def build_product_history(sales: DataFrame) -> DataFrame:
    """Build SCD Type 2 product history, taking each day's attributes from the sale with the highest id that day."""
    product_records = sales.filter(is_known_id("product_id") & is_known_date()).select(
        "product_id", "sale_date", "sale_id", *PRODUCT_ATTRIBUTES
    )
    daily_snapshots = get_latest_per_key(
        product_records, ["product_id", "sale_date"], ["sale_id"]
    )
    return build_scd2_history(
        daily_snapshots, "product_id", "sale_date", PRODUCT_ATTRIBUTES
    )


def with_product_version(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Add the version number and attributes from `build_product_history` as of each sale date, or nulls if none."""
    versions = history.select(
        "product_id", "start_date", "version_no", *PRODUCT_ATTRIBUTES
    )
    return as_of_join(
        sales.drop(*PRODUCT_ATTRIBUTES),
        versions,
        "product_id",
        on="sale_date",
        since="start_date",
    )


def cluster_product_ids(sales: DataFrame) -> DataFrame:
    """Cluster product ids that are transitively linked by sales with the same name and brand.

    Matching ignores leading and trailing spaces and ASCII case. A missing or default name or brand never matches.
    `cluster_id` is the smallest id in the cluster.
    """

    def normalize_match_key(column: str) -> Column:
        text = _ascii_lower(trim(column))
        return when(~text.isin("", DEFAULT_TEXT.lower()), text).alias(column)

    match_keys = ["product_name", "brand"]
    raw_listings = (
        sales.filter(is_known_id("product_id"))
        .select("product_id", *match_keys)
        .distinct()
    )
    listings = materialize(
        raw_listings.select("product_id", *map(normalize_match_key, match_keys))
    )
    # Linking each id to the smallest id with the same match keys gives the same components as linking every pair.
    min_ids = materialize(
        listings.dropna().groupBy(*match_keys).agg(F.min("product_id").alias("b"))
    )
    edges = listings.join(min_ids, match_keys).select(col("product_id").alias("a"), "b")
    non_root_members = connected_components(edges).toDF("product_id", "cluster_id")
    cluster_sizes = materialize(
        non_root_members.groupBy("cluster_id").agg(
            (count("*") + 1).alias("cluster_size")
        )
    )
    return (
        listings.select("product_id")
        .distinct()
        .join(non_root_members, "product_id", "left")
        .withColumn("cluster_id", coalesce("cluster_id", "product_id"))
        .join(cluster_sizes, "cluster_id", "left")
        .select(
            "product_id",
            "cluster_id",
            coalesce("cluster_size", lit(1)).alias("cluster_size"),
        )
    )


def impute_categories(
    sales: DataFrame, test_every: int = 5, smoothing: float = 0.5
) -> DataFrame:
    """Predict each product's category from its latest name, training on products with a known category.

    Labelled products whose id is divisible by `test_every` are held out with `role` set to `test`, so the output
    can be used to estimate prediction accuracy for the unlabelled ones.
    """
    product_records = sales.filter(is_known_id("product_id")).select(
        "product_id", "product_name", "category", "sale_date", "sale_id"
    )
    role = (
        when(col("category").isNull() | (col("category") == DEFAULT_TEXT), "unlabelled")
        .when(col("product_id") % test_every == 0, "test")
        .otherwise("train")
    )
    latest_records = get_latest_per_key(
        product_records, ["product_id"], ["sale_date", "sale_id"]
    )
    products = materialize(
        latest_records.select(
            "product_id", "product_name", "category", role.alias("role")
        )
    )
    training = products.filter(col("role") == "train")
    majority_class = (
        training.groupBy("category")
        .count()
        .agg(max_by("category", struct("count", "category")))
        .scalar()
    )
    return products.join(
        _predict_categories(products, smoothing), "product_id", "left"
    ).withColumn("predicted_category", coalesce("predicted_category", majority_class))


def _predict_categories(products: DataFrame, smoothing: float) -> DataFrame:
    """Classify product names with multinomial naive Bayes, scoring only categories that share a word with the name.

    The model is a word count table joined to the products, so the vocabulary can be of any size.
    """
    words = array_distinct(
        regexp_extract_all(_ascii_lower(col("product_name")), lit(r"[\p{L}\p{N}]+"), 0)
    )
    tokenized = products.withColumn("words", coalesce(words, array()))
    training = tokenized.filter(col("role") == "train")
    # Store weights as decimals so identical names get identical scores regardless of summation order.
    word_weights = materialize(
        training.select("category", explode("words").alias("word"))
        .groupBy("word", "category")
        .agg(log1p(count("*") / smoothing).cast("decimal(12,8)").alias("evidence"))
    )
    vocab_size = word_weights.agg(count_distinct("word")).scalar()
    class_stats = materialize(
        training.groupBy("category").agg(
            count("*").alias("products"), F.sum(size("words")).alias("class_words")
        )
    )
    score = (
        log("products")
        + col("evidence")
        - col("length") * log(col("class_words") + vocab_size * smoothing)
    )
    return (
        tokenized.select(
            "product_id", size("words").alias("length"), explode("words").alias("word")
        )
        .join(word_weights, "word")
        .groupBy("product_id", "length", "category")
        .agg(F.sum("evidence").alias("evidence"))
        .join(class_stats, "category")
        .withColumn("score", score)
        .groupBy("product_id")
        .agg(
            max_by("category", struct("score", "category")).alias("predicted_category")
        )
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
