"""Models for cycle signing propensity, completion time and clustering of customer needs."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    expm1,
    expr,
    greatest,
    least,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
)

from waymark.functions.times import days_between, timestamp_literal
from waymark.plans.cycles.rules import CUSTOMER_TYPE_KEYS
from waymark.sources.scratch import materialize

# L2 regularization strengths: a feature value needs roughly this many training cycles to affect a prediction.
_PROPENSITY_PRIOR = 8.0
_DURATION_PRIOR = 2.0


def score_signing_chance(cycles: DataFrame, learn_before: datetime) -> DataFrame:
    """Predict the signing probability of cycles created on or after ``learn_before``, training on earlier ones.

    ``cycles`` must have the ``CUSTOMER_TYPE_KEYS`` columns and ``sales_owner_id``. The model is a logistic
    regression on hashed features, so categories not seen in training have no effect.
    """
    feature_cols = [*CUSTOMER_TYPE_KEYS, "sales_owner_id"]
    dataset = materialize(
        cycles.select(
            "sales_stage_id",
            col("new_signing_date").isNotNull().alias("signed"),
            (col("sales_creation_date") < timestamp_literal(learn_before)).alias(
                "teaches"
            ),
            *feature_cols,
        )
    )
    # Aggregate identical examples into weighted rows so the cost per iteration does not grow with the table.
    train_df = materialize(
        dataset.filter("teaches")
        .groupBy(*feature_cols, expr("double(signed) AS label"))
        .count()
    )
    train_count, signed_count = train_df.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(sum(count * label), 0)"
    ).first()
    scoring_df = dataset.filter("NOT teaches")
    if signed_count in (0, train_count):
        return scoring_df.select(
            "sales_stage_id",
            "signed",
            lit((signed_count + 1) / (train_count + 2)).alias("probability"),
        )

    hasher = FeatureHasher(
        inputCols=feature_cols,
        categoricalCols=feature_cols,
        outputCol="features",
        numFeatures=2**15,
    )
    estimator = LogisticRegression(
        weightCol="count",
        regParam=_PROPENSITY_PRIOR / train_count,
        standardization=False,
        tol=1e-4,
    )
    predictions = estimator.fit(hasher.transform(train_df)).transform(
        hasher.transform(scoring_df)
    )
    return predictions.select(
        "sales_stage_id",
        "signed",
        vector_to_array("probability")[1].alias("probability"),
    )


def predict_days_to_complete(cycles: DataFrame, learn_before: datetime) -> DataFrame:
    """Predict the days from signing to completion for cycles signed on or after ``learn_before``.

    Trains on cycles completed before the cutoff, with customer type and proposed size as features. Durations
    are skewed and the effects are multiplicative, so the regression fits log duration and predicts a median.
    """
    proposal_size = col("new_proposal_attributes")
    dataset = materialize(
        cycles.filter("new_signing_date IS NOT NULL").select(
            "sales_stage_id",
            "new_signing_date",
            "new_completion_date",
            days_between("new_signing_date", "new_completion_date").alias(
                "actual_days"
            ),
            log(proposal_size).alias("log_size"),
            log(proposal_size).isNull().alias("unsized"),
            *CUSTOMER_TYPE_KEYS,
        )
    )
    cutoff = timestamp_literal(learn_before)
    is_before_cutoff = greatest("new_signing_date", "new_completion_date") < cutoff
    train_df = dataset.filter(is_before_cutoff & (col("actual_days") >= 0))
    train_count, min_days, max_days = train_df.selectExpr(
        "count(*)", "min(actual_days)", "max(actual_days)"
    ).first()
    scoring_df = dataset.filter(col("new_signing_date") >= cutoff)
    if min_days == max_days:
        return scoring_df.select(
            "sales_stage_id",
            "actual_days",
            lit(float(max_days or 0)).alias("predicted_days"),
        )

    hasher = FeatureHasher(
        inputCols=[*CUSTOMER_TYPE_KEYS, "log_size", "unsized"],
        outputCol="features",
        numFeatures=2**10,
    )
    estimator = LinearRegression(
        regParam=_DURATION_PRIOR / train_count, standardization=False, solver="normal"
    )
    model = estimator.fit(
        hasher.transform(train_df.withColumn("label", log1p("actual_days")))
    )
    clipped_days = least(greatest(expm1("prediction"), lit(min_days)), lit(max_days))
    predictions = model.transform(hasher.transform(scoring_df))
    return predictions.select(
        "sales_stage_id", "actual_days", clipped_days.alias("predicted_days")
    )


def cluster_needs(cycles: DataFrame, num_clusters: int, seed: int = 0) -> DataFrame:
    """Cluster cycles with k-means on the standardized logarithms of their original size and growth ratio."""
    original_size = col("original_attributes")
    design_size = col("new_design_attributes")
    dataset = materialize(
        cycles.filter((original_size > 0) & (design_size > 0)).select(
            "sales_stage_id",
            log(original_size).alias("log_size"),
            log(design_size.cast("double") / original_size).alias("log_growth"),
        )
    )
    feature_cols = ("log_size", "log_growth")
    stat_exprs = (
        struct(avg(name), stddev_pop(name), F.min(name) < F.max(name))
        for name in feature_cols
    )
    stats = dataset.select(*stat_exprs).first()
    scaled_cols = [
        (col(name) - mean) / stddev
        for name, (mean, stddev, has_variance) in zip(feature_cols, stats)
        if has_variance
    ]
    if num_clusters == 1 or not scaled_cols:
        return dataset.withColumn("cluster_id", lit(0))

    features_df = dataset.withColumn("features", array_to_vector(array(*scaled_cols)))
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=50, tol=5e-3, predictionCol="cluster_id"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
