"""Communities of artists who share listeners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.graph import components
from starload.plans.common import listen_events, play_rows
from starload.session import ensure_checkpoint_dir

COMMON_LISTENERS = 3


def _linked_to_hubs(heard: DataFrame, hubs: list) -> DataFrame:
    """``(a, b)``: each artist with those of a few artists ``hubs`` that share enough listeners with it."""
    fans = heard.where(F.col("artist").isin(hubs)).groupBy("user_id").agg(F.collect_set("artist").alias("hubs"))
    met = heard.join(fans, "user_id").select(F.col("artist").alias("a"), F.explode("hubs").alias("b"))
    return met.groupBy("a", "b").agg(F.count("*").alias("users")).where(F.col("users") >= COMMON_LISTENERS).select("a", "b")


def artist_co_listen_components_of(events: DataFrame, hubs: int = 16, slice_size: int = 500) -> DataFrame:
    """Each artist with the least artist of its community, and the community's size.

    Two artists are linked if three users played both. Counting every pair of a user's artists would take the square of the
    user's list. So each artist is first compared with the few most heard ones only. Nearly all artists are then in one community, and
    pairs among them are not counted any more. The keenest user, who may have played most artists, forms no pairs: a pair that other
    users have in common gets one more if that user played both.
    """
    ensure_checkpoint_dir(events.sparkSession)
    plays = play_rows(events, "user_id", "artist").select("user_id", "artist").distinct().checkpoint()
    known = plays.groupBy("artist").agg(F.count("*").alias("listeners")).where(F.col("listeners") >= COMMON_LISTENERS)
    heard = plays.join(known.select("artist"), "artist", "left_semi")
    best = [row.artist for row in known.orderBy(F.desc("listeners"), "artist").limit(hubs).collect()]
    links = _linked_to_hubs(heard, best).checkpoint()
    groups = components(links).checkpoint()
    largest = groups.groupBy("component").count().orderBy(F.desc("count"), "component").limit(1)
    joined = groups.join(largest, "component", "left_semi").select(F.col("node").alias("artist"), F.lit(True).alias("joined"))
    sizes = heard.groupBy("user_id").agg(F.count("*").alias("artists"))
    keenest = sizes.orderBy(F.desc("artists"), "user_id").limit(1).select("user_id")
    own = heard.join(keenest, "user_id", "left_semi").select("artist", F.lit(1).alias("own"))
    heard = heard.join(keenest, "user_id", "left_anti").join(joined, "artist", "left").join(own, "artist", "left").fillna(0, ["own"])
    # A keen user's artists are cut into slices, each of which meets the whole list.
    slices = heard.join(sizes, "user_id").withColumn("slices", F.ceil(F.col("artists") / slice_size).cast("int"))
    some = slices.where("joined IS NULL").select(
        "user_id", F.pmod(F.xxhash64("artist"), "slices").cast("int").alias("slice"), F.col("artist").alias("a"), F.col("own").alias("own_a")
    )
    others = slices.select(
        "user_id", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), F.col("artist").alias("b"), "joined", "own"
    )
    pairs = some.join(others, ["user_id", "slice"]).where("joined OR a < b")
    users = F.count("*") + F.max(F.col("own") * F.col("own_a"))
    counted = pairs.groupBy("a", "b").agg(users.alias("users")).where(F.col("users") >= COMMON_LISTENERS).select("a", "b")
    alone = plays.select(F.col("artist").alias("a"), F.col("artist").alias("b")).distinct()
    found = components(alone.union(counted).union(links)).checkpoint()
    sizes = found.groupBy("component").agg(F.count("*").alias("component_size"))
    return found.join(sizes, "component").select(F.col("node").alias("artist"), "component", "component_size")


def artist_co_listen_components(spark: SparkSession, folder: str) -> DataFrame:
    """Communities of artists linked by at least three common listeners."""
    return artist_co_listen_components_of(listen_events(spark, folder))

