"""Retailer analytics: segmentation by category mix and product recommendations."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    map_from_entries,
    max_by,
    row_number,
    sequence,
    struct,
)

from tallyhouse.functions.sales import earns_revenue, is_known_id
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.ordering import nulls_last, with_row_number
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize

# Key of the global ranking shared by all retailers. Peer group keys are prefixed, so they cannot collide with it.
_GLOBAL_PEER_GROUP = "everyone"
_RANKS_PER_ROW = 1_000


def segment_by_category_mix(
    sales: DataFrame, num_segments: int = 6, num_runs: int = 2
) -> DataFrame:
    """Cluster retailers with k-means, using each category's share of their sales count as features.

    Fits `num_runs` models with different seeds and keeps the one with the lowest sum of squared distances.
    """
    spark = sales.sparkSession
    category_counts = materialize(
        sales.filter(earns_revenue() & is_known_id("retailer_id"))
        .groupBy("retailer_id", "category")
        .agg(count("*").alias("sales"))
    )
    category_index = with_row_number(
        category_counts.select("category").distinct(), nulls_last("category"), "axis"
    )
    num_categories = category_index.count()
    per_retailer = (
        null_safe_join(category_counts, category_index, ["category"])
        .groupBy("retailer_id")
        .agg(
            F.sum("sales").alias("sales_count"),
            map_from_entries(collect_list(struct("axis", "sales"))).alias("sales"),
        )
    )
    if num_categories <= 1:
        return per_retailer.select(
            "retailer_id", "sales_count", lit(0).alias("segment")
        )

    shares = expr(
        f"transform(sequence(1L, {num_categories}L), axis -> coalesce(sales[axis], 0) / sales_count)"
    )
    features_df = materialize(
        per_retailer.select("retailer_id", "sales_count", shares.alias("shares"))
    )
    features_df = features_df.withColumn("features", array_to_vector(col("shares")))
    fit_fns = (
        KMeans(k=num_segments, seed=seed, maxIter=100, predictionCol="segment").fit
        for seed in range(num_runs)
    )
    models = run_concurrently(spark, *(partial(fit, features_df) for fit in fit_fns))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).select(
        "retailer_id", "sales_count", "segment"
    )


def get_assortments(sales: DataFrame) -> DataFrame:
    """Return the distinct (retailer_id, product_id) pairs from revenue-earning sales with known IDs."""
    return _filter_valid_sales(sales).select("retailer_id", "product_id").distinct()


def recommend_products(
    sales: DataFrame, top_n: int = 10, prior_weight: int = 20
) -> DataFrame:
    """Recommend the `top_n` products each retailer has never sold, ranked by popularity among its peers.

    Peers are retailers with the same top category. Scores are smoothed with a prior worth `prior_weight` average
    retailers, which pulls small groups toward global popularity. If a peer group has too few candidates, the global
    ranking supplies the rest.

    Avoids a cross join of retailers and products: a retailer that has sold n products only needs the first
    n + `top_n` entries of a ranking, so the candidate count scales with the number of retailer-product pairs sold.
    """
    sales_counts = materialize(
        _filter_valid_sales(sales)
        .groupBy("retailer_id", "product_id", "category")
        .count()
    )
    assortments = materialize(
        sales_counts.select("retailer_id", "product_id").distinct()
    )
    retailers = materialize(
        _assign_peer_groups(sales_counts).join(
            assortments.groupBy("retailer_id").count(), "retailer_id"
        )
    )
    rankings = _rank_products(assortments, retailers, prior_weight)
    rank_bounds = materialize(
        rankings.groupBy("peers").agg(
            F.min("place").alias("first"), F.max("place").alias("last")
        )
    )
    # Split long rank ranges into chunks and repartition before exploding them, to avoid skewed tasks.
    rank_chunks = (
        retailers.withColumn("peers", explode(array("peers", lit(_GLOBAL_PEER_GROUP))))
        .join(rank_bounds, "peers")
        .withColumn("last", least("last", col("first") + col("count") + top_n - 1))
        .select(
            "retailer_id",
            "last",
            explode(sequence("first", "last", lit(_RANKS_PER_ROW))).alias("first"),
        )
        .repartition(
            int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "retailer_id",
            "first",
        )
    )
    candidate_rank = explode(
        sequence("first", least("last", col("first") + _RANKS_PER_ROW - 1))
    )
    rank_window = Window.partitionBy("retailer_id").orderBy("place")
    return (
        rank_chunks.select("retailer_id", candidate_rank.alias("place"))
        .join(rankings.select("place", "product_id"), "place")
        .groupBy("retailer_id", "product_id")
        .agg(F.min("place").alias("place"))
        .join(assortments, ["retailer_id", "product_id"], "left_anti")
        .select(
            "retailer_id",
            row_number().over(rank_window).alias("position"),
            "product_id",
        )
        .filter(col("position") <= top_n)
    )


def with_later_sales(recommendations: DataFrame, later_sales: DataFrame) -> DataFrame:
    """Add a `sold_later` flag for evaluating recommendations: true if the retailer later sold the product."""
    later_assortments = get_assortments(later_sales).withColumn("sold_later", lit(True))
    joined = recommendations.join(
        later_assortments, ["retailer_id", "product_id"], "left"
    )
    return joined.select(
        *recommendations.columns, col("sold_later").isNotNull().alias("sold_later")
    )


def _filter_valid_sales(sales: DataFrame) -> DataFrame:
    return sales.filter(
        earns_revenue() & is_known_id("retailer_id") & is_known_id("product_id")
    )


def _assign_peer_groups(sales_counts: DataFrame) -> DataFrame:
    top_category = max_by("category", struct("sales", "category"))
    return (
        sales_counts.groupBy("retailer_id", "category")
        .agg(F.sum("count").alias("sales"))
        .groupBy("retailer_id")
        .agg(concat_ws(" ", lit("sellers of"), top_category).alias("peers"))
    )


def _rank_products(
    assortments: DataFrame, retailers: DataFrame, prior_weight: int
) -> DataFrame:
    """Rank products per peer group and then globally, numbering all rankings with one continuous `place` sequence."""
    global_counts = materialize(
        assortments.groupBy("product_id").agg(count("*").alias("overall"))
    )
    prior = col("overall") * prior_weight / retailers.agg(count("*")).scalar()
    peer_scores = (
        assortments.join(retailers.select("retailer_id", "peers"), "retailer_id")
        .groupBy("peers", "product_id")
        .count()
        .join(global_counts, "product_id")
        .select("peers", "product_id", (col("count") + prior).alias("score"))
    )
    all_scores = peer_scores.unionByName(
        global_counts.select(
            lit(_GLOBAL_PEER_GROUP).alias("peers"),
            "product_id",
            col("overall").alias("score"),
        )
    )
    return with_row_number(
        all_scores,
        [col("peers") == _GLOBAL_PEER_GROUP, "peers", desc("score"), "product_id"],
        "place",
    )
