"""Cluster movies into segments by age, runtime, rating and popularity using k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    expr,
    lit,
    log1p,
    size,
    stddev_pop,
    when,
)

from reelmill.plans.gold import VALID_RANGES, null_if_out_of_range
from reelmill.plans.silver import FILM_KEY
from reelmill.session import materialize


def segment_movies(
    movies: DataFrame, num_segments: int = 8, seed: int = 1
) -> DataFrame:
    """Assign each gold movie a ``segment``; null unless all four features are ``usable``."""
    features = {name: null_if_out_of_range(name) for name in VALID_RANGES}
    features["popularity"] = when(col("imdbVotes") >= 0, log1p("imdbVotes"))
    movies = materialize(
        movies.select(
            *FILM_KEY, array_compact(array(*features.values())).alias("values")
        )
    ).withColumn("usable", size("values") == len(features))
    valid_df = movies.filter("usable")
    values = [col("values")[index] for index in range(len(features))]
    valid_count, means, stddevs = valid_df.agg(
        count("*"), array(*map(avg, values)), array(*map(stddev_pop, values))
    ).first()
    invalid_df = movies.filter("NOT usable").select(
        *FILM_KEY, "usable", expr("int(NULL) segment")
    )
    if not valid_count:
        return invalid_df

    scaled = [
        (value - mean) / stddev if stddev > 1e-12 else lit(0.0)
        for value, mean, stddev in zip(values, means, stddevs)
    ]
    features_df = valid_df.withColumn("features", array_to_vector(array(*scaled)))
    model = KMeans(k=num_segments, predictionCol="segment", tol=0.02, seed=seed).fit(
        features_df
    )
    return model.transform(features_df).select(*invalid_df.columns).union(invalid_df)
