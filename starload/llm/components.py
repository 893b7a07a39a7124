"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.tables import store


def _towards_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node ``a`` to the least of them and ``a``.

    With ``larger_only`` the edges are seen from both ends and only larger neighbours move;
    otherwise each node sees its smaller neighbours, and moves with them.
    """
    if larger_only:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = edges.join(least, "a")
    if larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            least.select("a", F.col("low").alias("b"))
        )
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Every linked node with the least node that it reaches.

    Returns ``node`` and ``root``. Roots come back as nodes too. Links may repeat, point either way
    or join a node with itself (such a link adds nothing); links with a null end are ignored. Alternating
    star contractions need a number of rounds that grows with the logarithm of the longest chain.
    """
    edges = store(
        links.where(F.col(a).isNotNull() & F.col(b).isNotNull())
        .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .where("a <> b")
        .distinct(),
        "links",
    )
    before = None
    while True:
        edges = store(_towards_least(_towards_least(edges, True), False), "links")
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
