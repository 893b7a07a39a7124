"""What was in force at a moment, against plain searches over rows made up for the tests."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from starload.operators.sequences import as_of
from starload.plans import moments, sketches
from starload.plans.common import listen_events
from starload.streaming.conversions import first_submissions, stream_upgrade_conversions, upgrade_conversions_result
from tests.fixtures import E1, events_df, with_changes


def test_as_of_takes_the_latest_row_not_after(spark):
    rng = random.Random(1)
    # Key 1 holds most rows; times repeat and cross bucket borders, also below zero.
    rows = [[(rng.choice([1, 1, 1, 2, None]), rng.randint(-50, 200), rng.choice("abc")) for _ in range(150)] for _ in range(2)]
    left, right = (spark.createDataFrame(r, "k int, ts long, v string") for r in rows)
    got = as_of(left, right, ["k"], ["ts"], ["v"], "found", bucket_ms=20)
    want = [(k, t, v, max(((s, w) for j, s, w in rows[1] if j == k and s <= t), default=None)) for k, t, v in rows[0]]
    assert sorted(map(str, ((r.k, r.ts, r.v, r.found and tuple(r.found)) for r in got.collect()))) == sorted(map(str, want))


def test_levels_in_force(spark):
    history = [with_changes(E1, ts=ts, level=level, page=page) for ts, level, page in (
        (1000, "free", "Home"), (2000, "free", "Home"), (2000, "paid", "Help"), (9_000_000, None, "Home"))]
    new = [with_changes(E1, ts=ts, user_id=user, level="free") for ts, user in ((999, 1), (2000, 1), (2000, 1), (9_999_999, 1), (5000, 2), (5000, None))]
    got = moments.play_levels_as_of_history(events_df(spark, new), events_df(spark, history)).collect()
    assert sorted((r.user_id, r.ts, r.level_in_force, r.in_force_ts) for r in got if r.level_in_force) == [
        (1, 2000, "paid", 2000), (1, 9_999_999, "paid", 2000)]
    assert sorted((r.user_id, r.ts) for r in got if not r.level_in_force) == [(1, 999), (2, 5000)]


def test_rollup_counts_every_subtotal(spark, data_dir):
    events = listen_events(spark, f"{data_dir}/sf0.01")
    groups = defaultdict(set)
    summary = sketches.listener_summary(events)
    exact = events.where("page = 'NextSong' AND user_id IS NOT NULL AND ts IS NOT NULL").select(
        sketches.utc_date("ts"), sketches.state_of(F.col("location")), sketches.platform_of(F.col("user_agent")), "user_id")
    for day, state, platform, user in exact.distinct().collect():
        for mask in range(8):
            key = tuple(None if mask >> i & 1 else value for i, value in enumerate((day, state, platform)))
            groups[key + tuple(bool(mask >> i & 1) for i in range(3))].add(user)
    got = {tuple(r)[:6]: r.listeners_est for r in sketches.roll_up_listeners(summary).collect()}
    assert got.keys() == groups.keys() and len(got) > 1000
    assert all(abs(got[k] - len(users)) <= (1 if len(users) < 20 else len(users) * 0.05) for k, users in groups.items())
    assert sketches.roll_up_listeners(summary.limit(0)).collect() == []


def test_visits_are_paired_in_any_order_and_after_restarts(spark, scratch):
    rng = random.Random(3)
    pages = ["Upgrade", "Submit Upgrade", "Home"]
    rows = [(rng.choice([1, 1, 1, 2, 3, None]), rng.choice([None, *range(0, 90_000_000, 900_000)]), rng.choice(pages)) for _ in range(400)]
    want = {
        (m, t): min((s for n, s, p in rows if p == "Submit Upgrade" and n == m and s is not None and t <= s <= t + 3_600_000), default=None)
        for m, t, page in rows if page == "Upgrade" and m is not None and t is not None
    }
    schema = "member_id long, ts long, page string"
    for start in range(0, 400, 100):
        spark.createDataFrame(rows[start : start + 100], schema).repartition(2).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
        stream_upgrade_conversions(stream, f"{scratch}/out", f"{scratch}/checkpoint")
    got = upgrade_conversions_result(spark, f"{scratch}/out").collect()
    assert {(r.member_id, r.visit_ts): r.submit_ts for r in got} == want and len(got) == len(want)
    visits = spark.createDataFrame([(1, 5)], "member_id long, ts long")
    assert first_submissions(visits, visits.limit(0)).first().submit_ts is None
