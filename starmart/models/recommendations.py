"""Cluster-based product recommendations.

Customers are clustered by purchase history (``taste`` is the cluster id), and each cluster ranks
products by how many of its members bought them. Customers are recommended their cluster's top
products that they don't already own. Cost scales with the number of purchases: no customer is ever
scored against the whole catalogue.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import to_utc_date
from starmart.models.reporting import save_report
from starmart.operators.joins import prefilter_by_keys
from starmart.operators.numbering import (
    add_sequential_ids,
    repeat_rows,
    top_k_per_group,
)
from starmart.operators.validation import all_not_null
from starmart.sinks.files import write_parquet
from starmart.storage import checkpoint

OWNERSHIP_KEY = ["customer_id", "stock_code"]
REQUEST_KEY = ["customer_id", "taste"]
TOP_N_PRODUCTS = 50
# Products are hashed to this many features, which bounds the vector size for any basket.
NUM_BASKET_FEATURES = 1 << 14
# Smooth a cluster's purchase rates towards the global rates by adding this many average members.
PRIOR_MEMBERS = 5
# Pseudo-cluster of all customers. Its ranking is the baseline and the fallback for new customers.
GLOBAL_CLUSTER_ID = -1


def get_first_purchases(purchases: DataFrame) -> DataFrame:
    """Get the first UTC purchase date (``first_day``) per customer and product, ignoring returns."""
    return (
        purchases.filter(
            (F.col("quantity") > 0) & all_not_null(*OWNERSHIP_KEY, "invoice_date")
        )
        .groupBy(*OWNERSHIP_KEY)
        .agg(to_utc_date(F.min("invoice_date")).alias("first_day"))
    )


def _build_baskets(owned_products: DataFrame) -> DataFrame:
    hash_bucket = F.pmod(F.xxhash64("stock_code"), 4 * NUM_BASKET_FEATURES)
    return owned_products.groupBy("customer_id").agg(
        F.sort_array(F.collect_set(hash_bucket)).alias("basket"),
        F.count("*").alias("products_owned"),
    )


def train_basket_clusters(
    baskets: DataFrame, num_clusters: int = 24, seed: int = 1
) -> PipelineModel:
    """Fit k-means on L2-normalized basket vectors, using IDF to down-weight popular products."""
    stages = [
        HashingTF(
            inputCol="basket",
            outputCol="present",
            numFeatures=NUM_BASKET_FEATURES,
            binary=True,
        ),
        IDF(inputCol="present", outputCol="weighted"),
        Normalizer(inputCol="weighted", outputCol="features"),
        # The block solver fails when there are fewer distinct baskets than clusters.
        KMeans(
            predictionCol="taste",
            k=num_clusters,
            seed=seed,
            maxIter=8,
            initMode="random",
            solver="row",
        ),
    ]
    return Pipeline(stages=stages).fit(baskets)


def rank_products(owned_products: DataFrame, customers: DataFrame) -> DataFrame:
    """Score and rank (``place``) every product in each cluster, including ``GLOBAL_CLUSTER_ID``."""
    cluster_sizes = dict(customers.groupBy("taste").count().collect())
    cluster_sizes[GLOBAL_CLUSTER_ID] = sum(cluster_sizes.values())
    cluster_counts = F.map_from_entries(F.collect_list(F.struct("taste", "count")))
    product_buyers = (
        owned_products.join(customers, "customer_id")
        .groupBy("stock_code", "taste")
        .count()
        .groupBy("stock_code")
        .agg(
            F.map_concat(
                cluster_counts, F.create_map(F.lit(GLOBAL_CLUSTER_ID), F.sum("count"))
            ).alias("buyers")
        )
    )
    size_map = F.map_from_arrays(
        F.lit(list(cluster_sizes)), F.lit(list(cluster_sizes.values()))
    )
    buyers = F.col("buyers")
    prior = PRIOR_MEMBERS * buyers[GLOBAL_CLUSTER_ID] / cluster_sizes[GLOBAL_CLUSTER_ID]
    score = (F.zeroifnull(buyers[F.col("taste")]) + prior) / (
        F.col("members") + PRIOR_MEMBERS
    )
    scored_df = product_buyers.select(
        "*", F.explode(size_map).alias("taste", "members")
    )
    scored_df = checkpoint(
        scored_df.select("taste", "stock_code", score.alias("score"))
    )
    return add_sequential_ids(
        scored_df, [F.desc("score"), "stock_code"], "place", group="taste"
    )


def _recommend_from_top_n(
    owned_products: DataFrame, requests: DataFrame, top_products: DataFrame, k: int
) -> DataFrame:
    """Add ``offers``: up to ``k`` of the ``top_products`` the customer doesn't own, in rank order.

    ``top_products`` has a fixed size per cluster, which bounds both arrays and the broadcasts.
    """
    sorted_codes = F.sort_array(F.collect_list(F.struct("place", "stock_code")))[
        "stock_code"
    ]
    cluster_rankings = F.broadcast(
        top_products.groupBy("taste").agg(sorted_codes.alias("ranked"))
    )
    owned_top_products = (
        owned_products.join(F.broadcast(top_products), "stock_code", "semi")
        .groupBy("customer_id")
        .agg(F.collect_list("stock_code").alias("taken"))
    )
    offers = F.slice(F.array_except("ranked", F.coalesce("taken", F.array())), 1, k)
    joined_df = requests.join(owned_top_products, "customer_id", "left").join(
        cluster_rankings, "taste"
    )
    return joined_df.select(*requests.columns, offers.alias("offers"))


def _recommend_from_full_ranking(
    owned_products: DataFrame, requests: DataFrame, ranking: DataFrame, k: int
) -> DataFrame:
    """Recommend ``k`` new products from the top n + k, enough for a customer who owns n."""
    search_depths = requests.select(
        *REQUEST_KEY, (F.col("products_owned") + k).alias("depth")
    )
    candidates = (
        repeat_rows(search_depths, "depth", "place")
        .join(ranking, ["taste", "place"])
        .join(
            prefilter_by_keys(owned_products, requests.select("customer_id")),
            OWNERSHIP_KEY,
            "anti",
        )
    )
    return top_k_per_group(candidates, REQUEST_KEY, ["place"], k, "suggestion_rank")


def recommend(
    owned_products: DataFrame,
    requests: DataFrame,
    ranking: DataFrame,
    k: int,
    top_n: int = TOP_N_PRODUCTS,
) -> DataFrame:
    """Return the top ``k`` products not yet owned for each customer and cluster in ``requests``.

    The first ``top_n`` products satisfy nearly all requests. The few customers who own too many of
    those fall back to the full ranking.
    """
    top_products = ranking.filter(F.col("place") <= top_n)
    offers_df = checkpoint(
        _recommend_from_top_n(owned_products, requests, top_products, k)
    )
    has_k_offers = F.size("offers") == k
    top_n_recs = (
        offers_df.filter(has_k_offers)
        .select(*REQUEST_KEY, F.posexplode("offers").alias("position", "stock_code"))
        .join(F.broadcast(top_products), ["taste", "stock_code"])
        .select(
            *REQUEST_KEY,
            (F.col("position") + 1).alias("suggestion_rank"),
            "stock_code",
            "score",
        )
    )
    fallback_recs = checkpoint(
        _recommend_from_full_ranking(
            owned_products, offers_df.filter(~has_k_offers), ranking, k
        )
    )
    return top_n_recs.union(fallback_recs.select(top_n_recs.columns))


def count_hits(recommendations: DataFrame, purchases: DataFrame) -> DataFrame:
    """Count the model and baseline recommendations found in ``purchases``, as a single row."""
    return recommendations.join(purchases, OWNERSHIP_KEY, "semi").agg(
        F.count_if(F.col("taste") != GLOBAL_CLUSTER_ID).alias("model_successes"),
        F.count_if(F.col("taste") == GLOBAL_CLUSTER_ID).alias("baseline_successes"),
    )


def train_and_recommend(
    purchases: DataFrame, train_before: date, folder: str, k: int = 10
) -> DataFrame:
    """Recommend ``k`` new products to each customer with a purchase before ``train_before``.

    Saves the clustering model, the rankings and an evaluation report to ``folder``. The report counts
    recommendations that were purchased later, for the model and for a global popularity baseline.
    """
    first_purchases = checkpoint(get_first_purchases(purchases))
    is_train = F.col("first_day") < F.lit(train_before)
    owned_products = first_purchases.filter(is_train).select(*OWNERSHIP_KEY)
    holdout_df = first_purchases.filter(~is_train)
    baskets = checkpoint(_build_baskets(owned_products))
    customers = baskets.drop("basket").withColumn("taste", F.lit(0))
    if not baskets.isEmpty():
        model = train_basket_clusters(baskets)
        model.write().overwrite().save(f"{folder}/model")
        customers = checkpoint(model.transform(baskets).select(*customers.columns))

    ranking = rank_products(owned_products, customers)
    write_parquet(ranking, f"{folder}/ranking")
    requests = customers.withColumn(
        "taste", F.explode(F.array("taste", F.lit(GLOBAL_CLUSTER_ID)))
    )
    recommendations = recommend(owned_products, requests, ranking, k)
    save_report(count_hits(recommendations, holdout_df), folder)
    return recommendations.filter(F.col("taste") != GLOBAL_CLUSTER_ID).drop("taste")
