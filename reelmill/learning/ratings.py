"""Predict movie ratings from target-encoded categorical features such as director and genre."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    create_map,
    explode,
    explode_outer,
    greatest,
    isnotnull,
    least,
    lit,
    sqrt,
    when,
)

from reelmill.functions.parsing import first_number
from reelmill.functions.text import list_items
from reelmill.learning import holdout
from reelmill.operators.joins import salted_join
from reelmill.plans.gold import VALID_RANGES, null_if_out_of_range
from reelmill.plans.silver import FILM_KEY
from reelmill.session import materialize

CATEGORICAL_FEATURES = (
    "director",
    "primaryDirector",
    "listedIn",
    "country",
    "ageCertification",
)

# Smoothing: the number of pseudo-observations that shrink a category's mean toward the global mean.
PRIOR_WEIGHT = 3


def estimate_ratings(movies: DataFrame) -> DataFrame:
    """Compute each gold movie's ``predictedRating`` by ridge regression on target encodings."""
    actual = null_if_out_of_range("imdbRating")
    split = holdout.split(isnotnull(actual), first_number("showId"))
    movies = materialize(
        movies.select(
            *FILM_KEY, split, actual.alias("actualRating"), *CATEGORICAL_FEATURES
        )
    )
    train_count, global_mean = (
        movies.filter("split = 'train'").agg(count("*"), avg("actualRating")).first()
    )
    min_rating, max_rating = VALID_RANGES["imdbRating"]
    global_mean = lit(global_mean if train_count else (min_rating + max_rating) / 2)

    encoded_df = materialize(_target_encode(movies, global_mean))
    estimate = global_mean
    if train_count > len(CATEGORICAL_FEATURES):
        features = array_to_vector(array(*CATEGORICAL_FEATURES)).alias("features")
        train_df = encoded_df.filter("split = 'train'").select(
            features, F.expr("actualRating label")
        )
        # Encodings are already on the rating scale. Standardizing would amplify noisy features.
        model = LinearRegression(regParam=0.001, standardization=False).fit(train_df)
        terms = (
            col(feature) * float(weight)
            for feature, weight in zip(CATEGORICAL_FEATURES, model.coefficients)
        )
        estimate = sum(terms, lit(model.intercept))
    estimate = least(greatest(estimate, lit(min_rating)), lit(max_rating))

    def rmse(prediction: Column) -> Column:
        return sqrt(avg((prediction - col("actualRating")) ** 2))

    predictions = encoded_df.withColumn("predictedRating", estimate).drop(
        *CATEGORICAL_FEATURES
    )
    return holdout.report_evaluation(
        predictions, "rating RMSE", rmse(col("predictedRating")), rmse(global_mean)
    )


def _target_encode(movies: DataFrame, global_mean: Column) -> DataFrame:
    """Apply smoothed leave-one-out target encoding to each categorical feature.

    The encoding is the mean residual from ``global_mean`` of the *other* training movies in the
    same category, averaged over the movie's categories.
    """
    feature_map = create_map(
        *(
            expr
            for feature in CATEGORICAL_FEATURES
            for expr in (lit(feature), list_items(feature))
        )
    )
    residual = when(col("split") == "train", col("actualRating") - global_mean).alias(
        "own"
    )
    group_columns = [*FILM_KEY, "split", "actualRating"]
    exploded_df = movies.select(
        *group_columns, residual, explode(feature_map).alias("trait", "values")
    ).select(*group_columns, "own", "trait", explode_outer("values").alias("value"))
    # List items are never empty, so the empty string is a safe category for missing values.
    exploded_df = exploded_df.fillna({"value": ""})
    category_stats = exploded_df.groupBy("trait", "value").agg(
        F.sum("own").alias("total"),
        count("own").alias("rated"),
        count("*").alias("movies"),
    )
    encoding = F.expr(
        f"coalesce(total - coalesce(own, 0), 0) / (rated - int(own IS NOT NULL) + {PRIOR_WEIGHT})"
    )
    return (
        salted_join(exploded_df, category_stats, ["trait", "value"], "movies", FILM_KEY)
        .groupBy(*group_columns)
        .agg(
            *(
                avg(when(col("trait") == feature, encoding)).alias(feature)
                for feature in CATEGORICAL_FEATURES
            )
        )
    )
