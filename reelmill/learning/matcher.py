"""Match catalog listings to feed records with a classifier trained on human-labeled pairs."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    avg,
    coalesce,
    col,
    equal_null,
    greatest,
    isnotnull,
    length,
    levenshtein,
    lit,
    regexp_extract_all,
    size,
    try_divide,
)

from reelmill.functions.parsing import first_number, safe_int
from reelmill.functions.text import folded, words
from reelmill.learning import holdout
from reelmill.session import materialize

# Sentinel for features that can't be computed because either side is blank or unparseable.
MISSING_FEATURE_VALUE = -1.0


def score_pairs(pairs: DataFrame, seed: int = 1) -> DataFrame:
    """Predict each pair's ``matchProbability`` with a random forest on similarity features."""
    examples = materialize(
        pairs.select(
            col("review_id").alias("reviewId"),
            holdout.split(isnotnull("same_film"), col("review_id")),
            col("same_film").cast("double").alias("label"),
            array(
                *(
                    coalesce(feature, lit(MISSING_FEATURE_VALUE))
                    for feature in _pair_features()
                )
            ).alias("gaps"),
        )
    ).withColumn("features", array_to_vector("gaps"))
    train_df = examples.filter("split = 'train'")
    (match_rate,) = train_df.agg(coalesce(avg("label"), lit(0.0))).first()

    probability = lit(match_rate)
    if 0 < match_rate < 1:
        classifier = RandomForestClassifier(
            numTrees=25, maxDepth=6, minInstancesPerNode=2, seed=seed
        )
        examples = classifier.fit(train_df).transform(examples)
        probability = vector_to_array("probability")[1]
    scored = examples.select(
        "reviewId", "split", "label", probability.alias("matchProbability")
    )
    scored = scored.withColumn("predictedSame", col("matchProbability") >= 0.5)

    is_match = col("label") == 1
    model_accuracy = holdout.fraction_where(col("predictedSame") == is_match)
    baseline_accuracy = holdout.fraction_where(is_match == (match_rate >= 0.5))
    return holdout.report_evaluation(
        scored, "match accuracy", model_accuracy, baseline_accuracy
    ).drop("label")


def _pair_features() -> list[Column]:
    def parse_pair(
        parser, catalog_field: str, feed_field: str
    ) -> tuple[Column, Column]:
        return parser(f"catalog_{catalog_field}"), parser(f"feed_{feed_field}")

    def normalized_edit_distance(left: Column, right: Column) -> Column:
        return levenshtein(left, right) / greatest(length(left), length(right))

    def abs_diff(left: Column, right: Column) -> Column:
        return F.abs(left.cast("double") - right)

    def extract_numerals(title: str) -> Column:
        return regexp_extract_all(title, lit(r"\b(?:[0-9]+|[IVX]+)\b"), 0)

    def normalize_primary_director(names: str) -> Column:
        return folded(f"substring_index({names}, ',', 1)")

    titles = parse_pair(folded, "title", "title")
    title_words = parse_pair(words, "title", "title")
    directors = parse_pair(normalize_primary_director, "director", "director")
    return [
        levenshtein(*titles),
        normalized_edit_distance(*titles),
        abs_diff(*map(length, titles)),
        try_divide(
            size(array_intersect(*title_words)), size(array_union(*title_words))
        ),
        equal_null(*parse_pair(extract_numerals, "title", "title")).cast("double"),
        abs_diff(*parse_pair(safe_int, "year", "year")),
        normalized_edit_distance(*directors),
        abs_diff(*parse_pair(first_number, "duration", "runtime")),
    ]
