"""Scores of coming upgrades. The users and their habits are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from starload.plans.propensity import UPGRADED, WEEK, fit_propensity, free_users_by_week, upgrade_propensity_of

EVENT = "user_id int, ts long, page string, level string"


@pytest.fixture(scope="module")
def events(spark):
    """Six weeks in which users who look at the upgrade page often subscribe in the week after."""
    rng, rows = random.Random(1), [(None, 5, "Home", "free"), (1, None, "Home", "free"), (2, 6, None, None)]
    for user in range(400):
        for week in range(6):
            keen = rng.random() < 0.15
            pages = ["NextSong"] * rng.randint(1, 5) + ["Upgrade"] * (rng.randint(2, 4) if keen else 0)
            rows += [(user, week * WEEK + rng.randrange(WEEK), page, "free") for page in pages]
            if week < 5 and rng.random() < (0.8 if keen else 0.02):
                rows += [(user, (week + 1) * WEEK + rng.randrange(WEEK), UPGRADED, "paid")]
                break
    return spark.createDataFrame(rows + [(900, 6 * WEEK - 1, "NextSong", "paid")], EVENT).repartition(4).cache()


def test_held_out_users_are_ranked(events):
    rows = free_users_by_week(events, 6 * WEEK).where("moment > 0").cache()
    known = fit_propensity(rows.where("user_id % 3 > 0"))
    found = [(r.score, r.upgraded) for r in known.scores(rows.where("user_id % 3 = 0")).collect()]
    good, rest = ([s for s, label in found if label == wanted] for wanted in (1, 0))
    assert len(good) > 20
    assert sum((a > b) + (a == b) / 2 for a in good for b in rest) / len(good) / len(rest) > 0.8


def test_features_know_nothing_of_later_events(events):
    def at(table):
        rows = free_users_by_week(table, 6 * WEEK).where("moment = 2").collect()
        return {r.user_id: r.features.toArray().round(9).tolist() for r in rows}

    later = events.withColumn("page", F.when(F.col("ts") >= 4 * WEEK, "Error").otherwise(F.col("page"))).withColumn(
        "level", F.when(F.col("ts") >= 4 * WEEK, "paid").otherwise(F.col("level"))
    )
    assert at(events) and at(events) == at(later)


def test_every_free_user_has_a_score(events):
    rows = upgrade_propensity_of(events).collect()
    last = {}
    for r in sorted(events.where(f"ts >= {2 * WEEK} AND level IS NOT NULL AND user_id IS NOT NULL").collect(), key=lambda r: (r.ts, r.level)):
        last[r.user_id] = r.level
    assert sorted(r.user_id for r in rows) == sorted(user for user, level in last.items() if level == "free")
    assert all(0 <= r.score <= 1 and r.as_of == 6 * WEEK for r in rows)


def test_past_without_upgrades(spark, events):
    assert upgrade_propensity_of(spark.createDataFrame([], EVENT)).count() == 0
    assert {r.score for r in upgrade_propensity_of(events.where(F.col("page") == "NextSong")).collect()} == {0.0}
