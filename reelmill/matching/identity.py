"""Cluster the title variants of a film and the duplicate ids of a director.

Records that all match each other are linked to one representative instead of pairwise. This
produces the same connected components with no more edges than records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    monotonically_increasing_id,
    struct,
)

from reelmill.functions.text import folded
from reelmill.operators.components import connected_components
from reelmill.operators.edit_distance import find_single_edit_links
from reelmill.operators.joins import lookup_join, salted_join
from reelmill.plans.silver import FILM_KEY
from reelmill.session import materialize


def cluster_films(films: DataFrame) -> DataFrame:
    """Return each distinct title and year with its cluster's canonical (smallest) key and size.

    Records are linked if their normalized titles match and their years differ by at most one, or
    if their years match and their titles are one edit apart. Each connected component is a cluster.
    """
    nodes = films.select(*FILM_KEY).dropna().distinct()
    nodes = materialize(
        nodes.withColumns(
            {"node": monotonically_increasing_id(), "folded": folded("title")}
        )
    )
    edges = _link_by_normalized_title(nodes).union(
        find_single_edit_links(nodes, "node", ["releaseYear"], "title")
    )
    members = materialize(_with_component(nodes.drop("folded"), "node", edges))
    clusters = members.groupBy("component").agg(
        F.min(struct(*FILM_KEY)).alias("first"), count("*").alias("clusterSize")
    )
    return salted_join(
        members, clusters, ["component"], "clusterSize", ["node"]
    ).select(
        *FILM_KEY,
        col("first.title").alias("clusterTitle"),
        col("first.releaseYear").alias("clusterYear"),
        "clusterSize",
    )


def cluster_directors(ratings: DataFrame) -> DataFrame:
    """Map each director id to the smallest id transitively connected to it by shared names."""
    id_col = "directorPersonId"
    name_col = "directorName"
    aliases = materialize(ratings.select(id_col, name_col).distinct().dropna())
    min_ids = aliases.groupBy(name_col).agg(F.min(id_col).alias("firstId"))
    with_min_id = lookup_join(aliases, min_ids, [name_col], "inner")
    # Each name belongs to exactly one cluster, so count it once, on its smallest id.
    directors = with_min_id.groupBy(id_col).agg(
        count_if(expr(f"{id_col} = firstId")).alias("names")
    )
    members = materialize(
        _with_component(directors, id_col, with_min_id.select(id_col, "firstId"))
    )
    clusters = members.groupBy("component").agg(
        F.min(id_col).alias("canonicalPersonId"),
        count("*").alias("clusterIds"),
        F.sum("names").alias("clusterNames"),
    )
    clustered = salted_join(members, clusters, ["component"], "clusterIds", [id_col])
    return clustered.drop("component", "names")


def _link_by_normalized_title(nodes: DataFrame) -> DataFrame:
    """Link nodes that share a normalized title and are at most one year apart.

    Each node is bucketed into the two-year windows that start and end with its release year.
    """
    year_bucket = explode(expr("array(bigint(releaseYear), releaseYear + 1L)")).alias(
        "span"
    )
    bucketed = nodes.filter("folded IS NOT NULL").select("node", "folded", year_bucket)
    representatives = (
        bucketed.groupBy("folded", "span")
        .agg(F.min("node").alias("linked"), count("*").alias("entries"))
        .filter("entries > 1")
    )
    return lookup_join(bucketed, representatives, ["folded", "span"], "inner").select(
        "node", "linked"
    )


def _with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    joined = lookup_join(
        df, connected_components(edges).toDF(node_col, "component"), [node_col]
    )
    return joined.withColumn("component", coalesce("component", node_col))
