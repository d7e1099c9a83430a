"""Iterative graph algorithms as DataFrame loops.

Each round is a join of the edge table with the current vertex values and a
grouped aggregate, and reads the previous round's values exactly once, so
several rounds chain lazily inside one Spark job. Every ``chunk`` rounds the
values are written once as a table in the session's checkpoint folder and
read back, which runs the chained rounds and cuts the lineage. Edge and vertex tables are persisted
once so rounds never re-read the source tables.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.operators.lookups import bounded_broadcast
from matchlens.session import checkpoint_dir, run_id

CHUNK = 5


def _keep(df: DataFrame) -> DataFrame:
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    df.count()
    return df


def _written(df: DataFrame) -> DataFrame:
    """Run ``df`` once into a table in the checkpoint folder and read it back (cuts lineage)."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/matchlens-rounds/{run_id()}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    rel_tol: float = 5e-5,
) -> DataFrame:
    """PageRank with uniform teleport and dangling mass spread evenly.

    ``vertices`` has ``id``; ``edges`` has ``src``, ``dst`` and may repeat a
    pair (repeats add weight). Returns ``(id, score)`` with scores summing
    to 1, each within ``rel_tol`` (relative) of the exact fixed point.

    With both teleport and dangling mass spread uniformly, the scores are
    proportional to the solution of ``y = (1 - d) / N + d * P y`` where ``P``
    holds only real out-links; so rounds need no global sum, and one
    normalization at the end gives the scores. Starting with a total of 1
    leaves no error in the total where every vertex has an out-link; that
    error would shrink slowest. Rounds run in chunks of C;
    since the round map contracts by ``d``, after a chunk from ``y_a`` to
    ``y_b`` the error of ``y_b`` is at most ``d^C / (1 - d^C) * |y_b - y_a|``
    (L1), and the loop stops once that is below the tolerance scaled by the
    smallest possible score ``(1 - d) / N``. That bound holds whatever a chunk
    starts from, so after every second chunk the next one starts further along
    the way that the scores are moving (Aitken's extrapolation).
    """
    nodes = _keep(vertices.select("id").distinct())
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(None).cast("double").alias("score"))
    weights = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w"))
    totals = weights.groupBy("src").agg(F.sum("w").alias("w_total"))
    links = _keep(
        weights.join(totals, "src").select("src", "dst", (F.col("w") / F.col("w_total")).alias("p"))
    )
    teleport = F.lit((1.0 - damping) / n)
    # Small graphs broadcast their (persisted, counted) node and link tables,
    # leaving one shuffle per round; large ones fall back to shuffle joins.
    link_side = bounded_broadcast(links)
    node_side = bounded_broadcast(nodes)
    factor = damping**CHUNK / (1.0 - damping**CHUNK)
    bound = 0.5 * rel_tol * (1.0 - damping) / n
    y = _written(nodes.select("id", F.lit(1.0 / n).alias("score"), F.lit(0.0).alias("step")))
    while True:
        start, y = y, y.select("id", "score")
        for _ in range(CHUNK):
            # One shuffle per round: each node's teleport share and its
            # incoming contributions are summed by a single grouped aggregate.
            contrib = y.withColumnRenamed("id", "src").join(link_side, "src").select(
                F.col("dst").alias("id"), (F.lit(damping) * F.col("score") * F.col("p")).alias("score")
            )
            y = node_side.select("id", teleport.alias("score")).unionByName(contrib).groupBy("id").agg(
                F.sum("score").alias("score")
            )
        before = start.select("id", F.col("score").alias("old"), F.col("step").alias("last"))
        y = _written(y.join(before, "id").select("id", "score", (F.col("score") - F.col("old")).alias("step"), "last"))
        moved, along, length = y.select(
            F.sum(F.abs("step")), F.sum(F.col("step") * F.col("last")), F.sum(F.col("last") * F.col("last"))
        ).first()
        if factor * moved <= bound:
            break
        if length:
            ratio = min(max(along / length, 0.0), damping**CHUNK)
            ahead = F.col("score") + F.col("step") * F.lit(ratio / (1.0 - ratio))
            y = y.select("id", ahead.alias("score"), F.lit(0.0).alias("step"))
    links.unpersist()
    nodes.unpersist()
    total = y.select(F.sum("score")).scalar()
    return y.select("id", (F.col("score") / total).alias("score"))


def connected_components(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex id connected to it: ``(id, component)``.

    ``links`` has ``a`` and ``b`` (undirected, repeats and self-links allowed).
    See :func:`component_roots` for the method; vertices without a link are
    their own component.
    """
    roots = component_roots(links)
    return vertices.select("id").distinct().join(roots, "id", "left").select(
        "id", F.coalesce("component", "id").alias("component")
    )


def component_roots(links: DataFrame) -> DataFrame:
    """``(id, component)`` of every vertex that a link joins to a smaller one.

    Alternates two rewrites until the links no longer change: each vertex
    first hands its larger neighbours to its smallest neighbour, then does
    the same with its smaller neighbours. Paths shorten exponentially, so the
    number of rounds grows with the logarithm of the longest path. The loop
    ends only at the fixed point, where every link leads straight to the
    smallest vertex of its component. Each round is written once, which cuts
    the lineage; a vertex with very many links is reduced by partial
    aggregates and never gathered in one task.
    """
    hi, lo = F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")
    stars = _written(links.where(F.col("a") != F.col("b")).select(hi, lo).distinct())
    mark = _fingerprint(stars)
    while mark[0]:
        both = stars.union(stars.select("u", "v"))
        least = both.groupBy("v").agg(F.min("u").alias("m"))
        # Larger neighbours of v move to the smallest vertex that v knows.
        moved = both.where(F.col("u") > F.col("v")).join(least, "v").select(
            F.col("u").alias("v"), F.least("m", "v").alias("u")
        ).distinct()
        lowest = moved.groupBy("v").agg(F.min("u").alias("m"))
        rest = moved.join(lowest, "v").where(F.col("u") != F.col("m")).select(
            F.col("u").alias("v"), F.col("m").alias("u")
        )
        stars = _written(rest.union(lowest).distinct())
        before, mark = mark, _fingerprint(stars)
        if mark == before:
            break
    return stars.select(F.col("v").alias("id"), F.col("u").alias("component"))


def _fingerprint(pairs: DataFrame) -> tuple:
    """Row count and an order-free checksum, to tell whether a round changed anything."""
    return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("v", "u").cast("decimal(20,0)"))).first())
