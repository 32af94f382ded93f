"""Connected components and PageRank, implemented as joins and aggregations iterated to convergence.

Results are materialized between passes to truncate lineage, so a lost executor costs only one pass.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, pmod, xxhash64

from boardtape.operators.layout import lookup
from boardtape.sources.scratch import materialize

STEPS_PER_PASS = 6
BUNDLE_SIZE = 1_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node of its component as ``parent``. The root itself has no row.

    ``edges`` must point from a ``node`` to a lower ``parent``. The large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), shorten paths by a
    constant factor per pass instead of by one edge.
    """
    edges = materialize(edges)
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` from ``source``, ``destination`` and ``weight`` edges.

    Scores sum to 1, and dangling nodes (no outgoing edges) distribute theirs evenly over all nodes.
    Iteration stops once the total absolute change in a pass is within ``tolerance``.
    """
    nodes, links = _build_nodes_and_links(edges, damping)
    node_count, dangling_count = nodes.selectExpr(
        "count(*)", "count_if(bundles = 0)"
    ).first()
    scores = nodes.withColumn("score", lit(1 / max(node_count, 1)))
    dangling_mass = dangling_count / max(node_count, 1)
    delta = float(node_count)
    while delta > tolerance:
        # Hold the teleport and dangling-node contributions constant during a pass. This does not
        # change the fixed point and lets the whole pass run as a single query plan.
        base_score = (1 - damping + damping * dangling_mass) / node_count
        base_scores = scores.selectExpr(
            "node", f"{base_score!r}D AS score", "bundles", "score AS before"
        )
        for _ in range(STEPS_PER_PASS):
            scores = _propagate_scores(scores, links, base_scores)
        scores = materialize(scores)
        total_score, dangling_mass, delta = scores.selectExpr(
            "sum(score)",
            "sum(IF(bundles = 0, score, 0)) / sum(score)",
            "sum(abs(score - before))",
        ).first()
        scores = scores.withColumn("score", col("score") / total_score)
    return scores.select("node", "score")


def _build_nodes_and_links(
    edges: DataFrame, damping: float
) -> tuple[DataFrame, DataFrame]:
    """Return nodes with their number of ``bundles``, and links with their bundle and damped ``share``.

    The links of a high-degree node are hashed into several bundles to avoid skew in the join.
    """
    nodes = materialize(
        edges.selectExpr(
            "stack(2, source, weight, destination, NULL) AS (node, weight)"
        )
        .groupBy("node")
        .agg(
            F.sum("weight").alias("outflow"),
            ceil(count("weight") / BUNDLE_SIZE).alias("bundles"),
        )
    )
    links = lookup(
        edges.withColumnRenamed("source", "node"), nodes, ["node"], "destination"
    ).select(
        "node",
        pmod(xxhash64("destination"), "bundles").alias("bundle"),
        "destination",
        (damping * col("weight") / col("outflow")).alias("share"),
    )
    return nodes, materialize(links)


def _propagate_scores(
    scores: DataFrame, links: DataFrame, base_scores: DataFrame
) -> DataFrame:
    contributions = (
        scores.selectExpr(
            "node",
            "score",
            "explode(IF(bundles > 0, sequence(0, bundles - 1), NULL)) bundle",
        )
        .join(links, ["node", "bundle"])
        .selectExpr("destination", "score * share", "NULL", "NULL")
    )
    return (
        base_scores.union(contributions)
        .groupBy("node")
        .sum(*base_scores.columns[1:])
        .toDF(*base_scores.columns)
    )


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Repoint each edge to its parent's minimum parent, if there is one."""
    min_parents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return lookup(edges, min_parents, ["parent"], "node", "left").selectExpr(
        "node", "coalesce(lowest, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    return (
        lookup(edges, _get_min_parents(edges), ["node"], "parent")
        .selectExpr("IF(parent = lowest, node, parent) AS node", "lowest AS parent")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    return (
        edges.selectExpr("stack(2, node, 1, parent, 0) AS (id, parents)")
        .groupBy("id")
        .agg(F.sum("parents").alias("parents"), count("*").alias("edges"))
        .filter("parents > 0 AND edges > 1")
        .isEmpty()
    )
