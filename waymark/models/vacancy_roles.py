"""Predict a vacancy's role from its description and tags, for use when the title is ambiguous."""

from datetime import datetime

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr, lit

from waymark.functions.times import timestamp_literal
from waymark.plans.market.vocabulary import OTHER_ROLE, SEARCHED_FIELDS, Vocabulary
from waymark.sources.scratch import materialize


def predict_roles(
    vacancies: DataFrame, vocabulary: Vocabulary, learn_before: datetime
) -> DataFrame:
    """Train on vacancies with a recognized title first fetched before ``learn_before``, and predict the rest.

    The model is naive Bayes over the skills named in the description and tags. The title is used only to
    derive the label, ``title_role``.
    """
    classified = vocabulary.classify(
        vacancies,
        "role",
        "skill",
        keep=["job_id", "first_fetched_at"],
        fields=SEARCHED_FIELDS | {"skill": ("tags", "description")},
    )
    is_training = (col("role") != OTHER_ROLE) & (
        col("first_fetched_at") < timestamp_literal(learn_before)
    )
    dataset = materialize(
        classified.select(
            "job_id", expr("role AS title_role"), "skills", is_training.alias("teaches")
        )
    )
    train_df = dataset.filter("teaches")
    scoring_df = dataset.filter("NOT teaches")

    roles = sorted(
        row.title_role for row in train_df.select("title_role").distinct().collect()
    )
    skills = vocabulary.labels("skill")
    if len(roles) < 2 or not skills:
        return scoring_df.select(
            "job_id",
            "title_role",
            lit(roles[0] if roles else OTHER_ROLE).alias("predicted_role"),
        )

    vectorizer = CountVectorizerModel.from_vocabulary(
        skills, inputCol="skills", outputCol="features"
    )
    label = array_position(lit(roles), col("title_role")) - 1
    model = NaiveBayes().fit(vectorizer.transform(train_df.withColumn("label", label)))
    predicted_role = lit(roles)[col("prediction").cast("int")]
    return model.transform(vectorizer.transform(scoring_df)).select(
        "job_id", "title_role", predicted_role.alias("predicted_role")
    )
