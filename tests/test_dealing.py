"""Work on whole rows is spread over more tasks the more rows there are."""

from starload.plans import common
from starload.plans.activity import churned_users_of
from starload.plans.audits import deduplicate, duplicate_event_rows_of
from starload.schemas import STAGING_EVENTS


def _events(spark, rows):
    """Events made up for the test, from ``(user_id, ts, page, level)``."""
    names = ("user_id", "ts", "page", "level")
    return spark.createDataFrame([tuple(dict(zip(names, row)).get(c) for c in STAGING_EVENTS.columns) for row in rows], STAGING_EVENTS.schema)


def test_more_rows_are_compared_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(common, "ROWS_AT_ONCE", 10)
    events = _events(spark, [(1, n % 150, "Home", "free") for n in range(200)])
    assert deduplicate(events).rdd.getNumPartitions() == 21
    assert duplicate_event_rows_of(events).rdd.getNumPartitions() == 21
    assert deduplicate(events).count() == 150 and duplicate_event_rows_of(events).count() == 50


def test_rows_of_one_cancelled_user_are_joined_in_slices(spark, monkeypatch):
    monkeypatch.setattr(common, "ROWS_AT_ONCE", 10)
    rows = [(1, n, "NextSong", "free") for n in range(100)] * 2 + [(1, 90, "Cancellation Confirmation", "paid"), (2, 5, "NextSong", "free")]
    churned = churned_users_of(_events(spark, rows))
    assert [tuple(r) for r in churned.collect()] == [(1, 90, 0, 90, "paid")]
    assert "slice" in churned._jdf.queryExecution().optimizedPlan().toString()
