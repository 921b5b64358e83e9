"""Connected components via alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.operators.rows import stack
from matchform.operators.skew import salted_lookup_join
from matchform.sources.scratch import materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` in `edges` to its `root`, the minimum id in its component.

    `edges` has two id columns. The edge count never grows, each iteration is materialized, and a
    path converges in a number of iterations logarithmic in its length.
    """
    endpoints = F.greatest(*edges.columns).alias("high"), F.least(*edges.columns).alias(
        "low"
    )
    current_edges = materialize(
        edges.select(*endpoints).filter("high > low").distinct(), "links"
    )
    while not _is_star_forest(current_edges):
        current_edges = materialize(
            _small_star(materialize(_large_star(current_edges), "links")), "links"
        )
    return current_edges.toDF("node", "root")


def _get_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("parent"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if smaller."""
    parents = _get_parents(edges).withColumnRenamed("high", "low")
    joined = salted_lookup_join(edges, parents, ["low"], spread_by="high", how="left")
    return joined.select("high", F.coalesce("parent", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the minimum of those neighbours."""
    joined = salted_lookup_join(edges, _get_parents(edges), ["high"], spread_by="low")
    child = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(child.alias("high"), F.col("parent").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has no other neighbour."""
    endpoints = [
        {"node": F.col("high"), "is_child": True},
        {"node": F.col("low"), "is_child": False},
    ]
    nodes = edges.select(stack(endpoints)).groupBy("node")
    not_converged = F.bool_or("is_child") & (F.count("*") > 1)
    return nodes.agg(not_converged.alias("unsettled")).filter("unsettled").isEmpty()
