"""Skill co-occurrence analysis and frequent itemset mining."""

import math
from fractions import Fraction

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.fpm import FPGrowth
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    col,
    explode,
    lit,
    map_from_arrays,
    size,
    sort_array,
)

from waymark.plans.market.vocabulary import Vocabulary
from waymark.sources.scratch import materialize

# Sentinel added to every vacancy, so its row and column in the co-occurrence matrix hold the marginal totals.
_WILDCARD = "\N{NULL}"


def compute_skill_pair_lift(vacancies: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute the vacancy count and lift for each pair of co-occurring skills.

    To avoid generating pairs per vacancy, the indicator vectors of each skill's vacancies are summed
    into one row of the co-occurrence matrix.
    """
    labels = [_WILDCARD, *vocabulary.labels("skill")]
    encoder = CountVectorizerModel.from_vocabulary(
        labels, inputCol="skills", outputCol="wanted"
    )
    matrix = (
        encoder.transform(
            vacancies.select(array_prepend("skills", _WILDCARD).alias("skills"))
        )
        .select(explode("skills").alias("skill_a"), "wanted")
        .groupBy("skill_a")
        .agg(
            vector_to_array(Summarizer.numNonZeros(col("wanted")))
            .cast("array<bigint>")
            .alias("counts")
        )
    )
    skill_a_count = col("counts")[0]
    matrix_with_totals = matrix.withColumns(
        {
            "with_a": skill_a_count,
            "total": F.max(skill_a_count).over(Window.partitionBy()),
        }
    )
    exploded_counts = explode(map_from_arrays(lit(labels), "counts")).alias(
        "skill_b", "vacancies"
    )
    pair_counts = matrix_with_totals.select(
        "skill_a", "with_a", "total", exploded_counts
    )
    return (
        pair_counts.filter("vacancies > 0")
        .withColumn("with_b", F.max("vacancies").over(Window.partitionBy("skill_b")))
        .filter(
            (col("skill_a") < col("skill_b"))
            & (col("skill_a") != _WILDCARD)
            & (col("skill_b") != _WILDCARD)
        )
        .selectExpr(
            "skill_a",
            "skill_b",
            "vacancies",
            "vacancies / with_a AS share_of_a",
            "vacancies / with_b AS share_of_b",
            "vacancies / with_a * total / with_b AS lift",
        )
    )


def find_frequent_skill_sets(
    vacancies: DataFrame, min_vacancies: int, min_share: float
) -> DataFrame:
    """Find all itemsets of two or more skills whose support meets both ``min_vacancies`` and ``min_share``."""
    baskets = materialize(vacancies.select("skills"))
    total = baskets.count()
    min_count = max(1, min_vacancies, math.ceil(Fraction(str(min_share)) * total))
    # Subtract 0.5 so that floating-point error cannot shift the count threshold.
    min_support = min(1.0, (min_count - 0.5) / max(total, 1))
    itemsets = (
        FPGrowth(itemsCol="skills", minSupport=min_support).fit(baskets).freqItemsets
    )
    return itemsets.filter((size("items") >= 2) & (col("freq") >= min_count)).select(
        array_join(sort_array("items"), ", ").alias("bundle"),
        size("items").alias("skill_count"),
        col("freq").alias("vacancies"),
        (col("freq") / max(total, 1)).alias("share"),
    )
