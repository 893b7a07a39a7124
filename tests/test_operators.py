"""Identity keys, bucketed ordered scans and PageRank against direct computations."""

from pathlib import Path

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from starload.operators.graph import pagerank
from starload.operators.identity import with_identity
from starload.operators.sequences import previous_values, running_count, sort_keys
from starload.session import settings, tables_sized_as_rows
from tests.fixtures import sorted_rows


def test_identity_is_dense_and_ordered(spark):
    df = spark.range(0, 500).select((F.col("id") % 37).alias("a"), (F.col("id") % 11).alias("b"))
    df = df.union(spark.createDataFrame([(None, 1)], "a long, b long"))
    out = with_identity(df, "sid", ["a", "b"], start=10, num_partitions=4)
    rows = [tuple(r) for r in out.orderBy("sid").collect()]
    assert [r[0] for r in rows] == list(range(10, 511))
    keys = [(r[1] is not None, r[1] if r[1] is not None else 0, r[2]) for r in rows]
    assert keys == sorted(keys)


def test_bucketed_previous_and_running_count_equal_plain_windows(spark):
    # One hot key with rows spread over many hours, plus a few small keys.
    rows = [(1, t * 1_000_000) for t in range(300)] + [(2, 5), (2, 7_200_000), (3, 1)]
    df = spark.createDataFrame(rows, "k int, ts long").withColumn("flag", F.col("ts") % 3 == 0)
    w = Window.partitionBy("k").orderBy("ts")
    expected = df.select("k", "ts", F.lag("ts").over(w).alias("prev_ts"),
                         F.sum(F.col("flag").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"))
    got = previous_values(df, ["k"], sort_keys("ts"), ["ts"], bucket_ms=3_600_000)
    got = running_count(got, ["k"], sort_keys("ts"), "flag", "run", bucket_ms=3_600_000)
    assert sorted_rows(got, "k", "ts", "prev_ts", "run") == sorted_rows(expected, "k", "ts", "prev_ts", "run")


def test_pagerank_matches_linear_solve(spark):
    edges = [(0, 1, 1.0), (1, 2, 2.0), (2, 0, 1.0), (2, 1, 1.0), (3, 3, 1.0), (1, 1, 1.0)]
    nodes = spark.createDataFrame([(i,) for i in range(5)], "id long")
    e = spark.createDataFrame(edges, "src long, dst long, weight double")
    got = dict(tuple(r) for r in pagerank(nodes, e).collect())
    n = 5
    m = np.zeros((n, n))
    for s, d, wt in edges:
        m[s, d] += wt
    out = m.sum(1, keepdims=True)
    p = np.where(out > 0, m / np.where(out > 0, out, 1), 1.0 / n)
    x = np.linalg.solve(np.eye(n) - 0.85 * p.T, np.full(n, 0.15 / n))
    for i in range(n):
        assert abs(got[i] - x[i]) / x[i] < 1e-6


def test_pagerank_returns_text_ids(spark):
    pairs = [("x" * 50 + str(i), "x" * 50 + str((i * 7 + 1) % 20), 1.0) for i in range(20)]
    nodes = spark.createDataFrame([(src,) for src, _, _ in pairs], "id string")
    ranks = pagerank(nodes, spark.createDataFrame(pairs, "src string, dst string, weight double"), tol=0.01)
    assert {r.id for r in ranks.collect()} == {src for src, _, _ in pairs}
    assert abs(sum(r["rank"] for r in ranks.collect()) - 1) < 1e-9


def test_compressed_tables_are_not_broadcast_by_their_file_size(spark, scratch):
    spark.range(200_000).select("id", F.lit("the same text in each row").alias("text")).coalesce(1).write.parquet(f"{scratch}/t")
    size = sum(file.stat().st_size for file in Path(scratch, "t").glob("*.parquet"))

    def broadcast() -> bool:
        table = spark.read.parquet(f"{scratch}/t")
        plan = table.join(table.withColumnRenamed("text", "other"), "id")._jdf.queryExecution().executedPlan()
        return "BroadcastHashJoin" in plan.toString()

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": str(3 * size)}):
        assert broadcast()
        with tables_sized_as_rows(spark):
            assert not broadcast()
