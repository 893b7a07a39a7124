"""Column helpers on small made-up rows: state codes, platforms, UTC dates and top-k ties."""

import datetime as dt

from pyspark.sql import functions as F

from starload.functions.text import platform_of, state_of
from starload.functions.timeparts import epoch_ms_to_seconds, iso_week_start, month_start, utc_date
from starload.operators.ranking import top_with_ties
from tests.fixtures import sorted_rows


def test_state_codes(spark):
    df = spark.createDataFrame(
        [("Harlow-Harlow, IL-GA",), ("Belmont, MN",), ("No comma",), (None,), ("A, B, tx ",)], "location string"
    )
    assert [r[0] for r in df.select(state_of(F.col("location"))).collect()] == ["IL", "MN", None, None, "tx"]


def test_platform_rules_in_order(spark):
    agents = [
        '"Mozilla/5.0 (iPhone; CPU iPhone OS 16_0 like Mac OS X)"',
        "Mozilla/5.0 (Linux; Android 13)",
        "Mozilla/5.0 (Windows NT 10.0; Win64; x64)",
        "Mozilla/5.0 (Macintosh; Intel Mac OS X 13_8)",
        "Mozilla/5.0 (X11; Ubuntu)",
        "curl/8.0",
        "mozilla (windows)",
        None,
    ]
    df = spark.createDataFrame([(a,) for a in agents], "ua string")
    got = [r[0] for r in df.select(platform_of(F.col("ua"))).collect()]
    assert got == ["ios", "android", "windows", "mac", "linux", "other", "other", "unknown"]


def test_utc_dates_and_weeks(spark):
    df = spark.createDataFrame([(1798675200000,), (1798761599999,), (-1,), (1798934400000,)], "ts long")
    rows = df.select(utc_date("ts"), iso_week_start("ts"), month_start("ts"), epoch_ms_to_seconds("ts")).collect()
    assert rows[0][0] == dt.date(2026, 12, 31) and rows[0][1] == dt.date(2026, 12, 28)
    assert rows[1][0] == dt.date(2026, 12, 31)
    assert rows[2][0] == dt.date(1969, 12, 31) and rows[2][3] == 0
    assert rows[3][0] == dt.date(2027, 1, 3) and rows[3][1] == dt.date(2026, 12, 28) and rows[3][2] == dt.date(2027, 1, 1)


def test_top_k_keeps_ties_at_the_cut(spark):
    df = spark.createDataFrame([("a", 5), ("b", 4), ("c", 4), ("d", 3), ("e", 1)], "k string, plays long")
    assert sorted_rows(top_with_ties(df, "plays", 2), "k", "rank") == [("a", 1), ("b", 2), ("c", 2)]
    weekly = df.withColumn("w", F.lit(1))
    assert sorted_rows(top_with_ties(weekly, "plays", 3, ["w"]), "k", "rank") == [("a", 1), ("b", 2), ("c", 2)]
