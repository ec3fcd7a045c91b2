"""Approximate aggregations over the feed that shuffle fixed-size sketches instead of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from reelmill.plans.silver import FILM_KEY

# 2**15 registers or entries give a standard error of about 0.6%.
SKETCH_BITS = 15

# A quantile's rank error is at most the value count divided by this accuracy.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
MEASURES = ("imdbRating", "imdbVotes", "runtimeMinutes")


def distinct_by_file_year(ratings: DataFrame) -> DataFrame:
    """Estimate distinct films and directors per file year, and overall by merging HLL sketches."""
    yearly = ratings.groupBy("fileYear").agg(
        count("*").alias("records"),
        hll_sketch_agg(xxhash64(*FILM_KEY), SKETCH_BITS).alias("films"),
        hll_sketch_agg("primaryDirector", SKETCH_BITS).alias("directors"),
    )
    overall = yearly.agg(
        coalesce(F.sum("records"), lit(0)).alias("records"),
        hll_union_agg("films").alias("films"),
        hll_union_agg("directors").alias("directors"),
    )
    estimates = {name: hll_sketch_estimate(name) for name in ("films", "directors")}
    return (
        yearly.select(lit("year").alias("scope"), "*")
        .unionByName(overall.withColumn("scope", lit("all")), allowMissingColumns=True)
        .withColumns(estimates)
    )


def quantiles_by_year(ratings: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of each measure per release year."""

    def summarize(measure: str) -> Column:
        probabilities = list(QUANTILES.values())
        quantiles = percentile_approx(
            col(measure).cast("double"), probabilities, QUANTILE_ACCURACY
        )
        return struct(
            lit(measure).alias("measure"),
            count(measure).alias("valueCount"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )

    return (
        ratings.groupBy("releaseYear")
        .agg(array(*map(summarize, MEASURES)).alias("measures"))
        .select("releaseYear", inline("measures"))
        .filter("valueCount > 0")
    )


def find_heavy_hitters(ratings: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Return the films whose fraction of all records is at least ``min_support``.

    A frequent-items pass yields at most ``2 / min_support`` candidates with no false negatives. A
    second pass counts the candidates, grouping all other records under a single null key.
    """
    hashed = ratings.select(*FILM_KEY, xxhash64(*FILM_KEY).alias("film"))
    (candidates,) = hashed.freqItems(["film"], min_support / 2).first()
    is_candidate = expr(
        f"film IN ({', '.join(f'{film_hash}L' for film_hash in candidates) or 'NULL'})"
    )
    counts = hashed.groupBy(when(is_candidate, struct(*FILM_KEY)).alias("key")).count()
    films = collect_list(struct("key.*", col("count").alias("estimatedRecords")))
    return (
        counts.agg(films.alias("films"), F.sum("count").alias("totalRecords"))
        .select(inline("films"), "totalRecords")
        .filter(
            isnotnull("title")
            & (expr("estimatedRecords / totalRecords") >= min_support)
        )
    )


def overlap_by_year(movies: DataFrame, ratings: DataFrame, years: range) -> DataFrame:
    """Estimate distinct titles per year in the catalog, the feed, their union and intersection."""

    def build_sketches(df: DataFrame, output_column: str) -> DataFrame:
        all_years = df.sparkSession.range(years.start, years.stop, numPartitions=1)
        return (
            df.select(*FILM_KEY)
            .filter(col("releaseYear").between(years[0], years[-1]))
            .union(all_years.selectExpr("NULL", "int(id)"))
            .groupBy("releaseYear")
            .agg(theta_sketch_agg("title", SKETCH_BITS).alias(output_column))
        )

    catalog_count = theta_sketch_estimate("listed")
    feed_count = theta_sketch_estimate("rated")
    intersection_count = theta_sketch_estimate(theta_intersection("listed", "rated"))
    union_count = theta_sketch_estimate(theta_union("listed", "rated", SKETCH_BITS))
    return (
        build_sketches(movies, "listed")
        .join(build_sketches(ratings, "rated"), "releaseYear")
        .select(
            "releaseYear",
            catalog_count.alias("catalogTitles"),
            feed_count.alias("ratedTitles"),
            union_count.alias("eitherTitles"),
            least(intersection_count, catalog_count, feed_count).alias("sharedTitles"),
        )
    )
