"""PageRank on a weighted directed graph, as iterated DataFrame joins.

``r' = (1 - d) / N + d * (sum over in-edges of r(u) * w(u, v) / W(u) + D / N)``
where ``W(u)`` is the total out-weight of ``u`` and ``D`` the rank held by
nodes without out-edges, spread uniformly.  Nodes are numbered, since their
ids may be long texts.  Edges (normalised once) are cached by their source,
and ranks by their node; so an iteration, which joins them and aggregates by
target, only moves one number for each target and task.  Lineage is cut with a
reliable checkpoint every few iterations, and the iteration stops once the
largest relative change falls below the tolerance.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.session import ensure_checkpoint_dir


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-8,
    max_iter: int = 400,
    check_every: int = 5,
    checkpoint_every: int = 10,
) -> DataFrame:
    """``(id, rank)`` for ``nodes(id)`` and ``edges(src, dst, weight)``; ranks sum to 1.

    Stops when the largest relative change of a rank between iterations is
    below ``tol``; the distance to the fixed point is then at most about
    ``tol * damping / (1 - damping)``.  Raises an error if ``max_iter`` iterations do not get there.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    named = nodes.select("id", F.monotonically_increasing_id().alias("n")).checkpoint(eager=True)
    n = named.count()
    numbered = edges.join(named.select(F.col("id").alias("src"), F.col("n").alias("s")), "src").join(
        named.select(F.col("id").alias("dst"), F.col("n").alias("d")), "dst"
    ).select(F.col("s").alias("src"), F.col("d").alias("dst"), "weight").checkpoint(eager=True)
    out_w = numbered.groupBy("src").agg(F.sum("weight").alias("out_w"))
    norm = numbered.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("out_w")).alias("p"))
    norm = norm.repartition(parts, "src").sortWithinPartitions("src").persist(StorageLevel.MEMORY_AND_DISK)
    has_out = out_w.select(F.col("src").alias("id"), F.lit(True).alias("has_out"))
    base = named.select(F.col("n").alias("id")).join(has_out, "id", "left").select("id", F.coalesce("has_out", F.lit(False)).alias("has_out"))
    base = base.repartition(parts, "id").sortWithinPartitions("id").persist(StorageLevel.MEMORY_AND_DISK)
    norm.count(), base.count()
    ranks = base.withColumn("rank", F.lit(1.0 / n))
    for i in range(1, max_iter + 1):
        # One number reaches the driver; a subquery here would repeat the lineage in every plan.
        dangling = F.lit(ranks.where(~F.col("has_out")).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0])
        contrib = norm.join(ranks.select(F.col("id").alias("src"), "rank"), "src").groupBy("dst").agg(
            F.sum(F.col("p") * F.col("rank")).alias("inflow")
        )
        new = base.join(contrib.withColumnRenamed("dst", "id"), "id", "left").select(
            "id", "has_out",
            (F.lit((1 - damping) / n) + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + dangling / F.lit(n))).alias("rank"),
        )
        if i % checkpoint_every == 0:
            # A checkpoint forgets how its rows are dealt out.
            new = new.checkpoint(eager=True).repartition(parts, "id").sortWithinPartitions("id")
        new = new.persist(StorageLevel.MEMORY_AND_DISK)
        new.count()
        converged = False
        if i % check_every == 0:
            change = new.join(ranks.select("id", F.col("rank").alias("old")), "id").agg(
                F.max(F.abs(F.col("rank") - F.col("old")) / F.col("old"))
            ).first()[0]
            converged = change is not None and change < tol
        ranks.unpersist()
        ranks = new
        if converged:
            break
    else:
        raise RuntimeError(f"ranks still change by more than {tol} after {max_iter} iterations")
    norm.unpersist()
    base.unpersist()
    return named.join(ranks.select(F.col("id").alias("n"), "rank"), "n").select("id", "rank")


def _towards_least(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its least one, then each node's smaller neighbours to the least of them."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    least = larger.groupBy("a").agg(F.min("b").alias("low"))
    smaller = larger.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return smaller.union(least.select("a", F.col("low").alias("b"))).where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of ``links(a, b)``: the least node that it reaches.

    Links may point either way, repeat or join a node with itself. The number of passes grows with the logarithm of the longest chain.
    """
    ensure_checkpoint_dir(links.sparkSession)
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    links, before = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint(), None
    while before != (now := links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()):
        links, before = _towards_least(links).checkpoint(), now
    found = nodes.join(links, F.col("node") == F.col("a"), "left")
    return found.select("node", F.coalesce("b", "node").alias("component"))
