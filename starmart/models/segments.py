"""Customer segmentation using k-means on spending and review activity."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import money
from starmart.plans.purchases import aggregate_customer_spend
from starmart.plans.reviews import aggregate_user_totals
from starmart.storage import checkpoint

FEATURE_COLUMNS = ("amount_spent", "purchase_rows", "review_count", "review_score")


def build_customer_features(purchases: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate the four feature columns for each buyer, filling missing totals with 0."""
    review_totals = aggregate_user_totals(reviews).withColumnRenamed(
        "user_id", "customer_id"
    )
    return (
        aggregate_customer_spend(purchases)
        .join(review_totals, "customer_id", "left")
        .withColumn("amount_spent", money.coalesce_zero(F.col("amount_spent")))
        .fillna(0, ["review_count", "review_score"])
        .select("customer_id", *FEATURE_COLUMNS)
    )


def _with_log_features(features_df: DataFrame) -> DataFrame:
    """Add log-scaled features so outliers such as house accounts don't form their own segment."""
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in FEATURE_COLUMNS
    ]
    return features_df.withColumn("magnitudes", array_to_vector(F.array(*log_features)))


def train(
    features_df: DataFrame, num_segments: int = 5, seed: int = 1
) -> PipelineModel:
    """Fit the feature scaling and k-means pipeline."""
    stages = [
        StandardScaler(inputCol="magnitudes", outputCol="features", withMean=True),
        # The block solver fails when there are fewer distinct customers than segments.
        KMeans(
            predictionCol="segment",
            k=num_segments,
            seed=seed,
            maxIter=50,
            tol=0.01,
            solver="row",
        ),
    ]
    return Pipeline(stages=stages).fit(_with_log_features(features_df))


def assign(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Assign each customer to the ``segment`` with the nearest centroid."""
    return model.transform(_with_log_features(features_df)).select(
        *features_df.columns, "segment"
    )


def train_and_assign(
    purchases: DataFrame, reviews: DataFrame, folder: str
) -> DataFrame:
    """Train on all buyers, save the model to ``folder``, and assign each buyer a segment."""
    features_df = checkpoint(build_customer_features(purchases, reviews))
    if features_df.isEmpty():
        return features_df.withColumn("segment", F.lit(0))
    model = train(features_df)
    model.write().overwrite().save(f"{folder}/model")
    return assign(model, features_df)


def assign_segments(purchases: DataFrame, reviews: DataFrame, folder: str) -> DataFrame:
    """Assign segments to buyers, including new ones, using the model saved in ``folder``."""
    return assign(
        PipelineModel.load(f"{folder}/model"),
        build_customer_features(purchases, reviews),
    )
