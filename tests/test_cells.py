"""Cell cleaning, typing, time zones, labels and display formats."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hoopcast.functions import cells as C
from hoopcast.functions import formats as FMT
from hoopcast.functions import labels as LB
from hoopcast.functions import time as TM


def one(spark, expr, value, ddl="string"):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr(F.col("v")).alias("r")) \
        .collect()[0]["r"]


def test_strip_mojibake(spark):
    # deliberately mis-encoded cell texts, made up for the test
    cells = ["aÃ\u009fbÃ", "aÃ", "\u009f", None]
    got = spark.createDataFrame([(cells,)], "v array<string>") \
        .select(C.strip_mojibake(F.col("v")).alias("r"),
                C.mojibake_changes(F.col("v")).alias("n")).collect()[0]
    assert got["r"] == ["ab", "aÃ", "\u009f", None]
    assert got["n"] == 1


@pytest.mark.parametrize("raw,want", [
    ("\tHarbor Owls ", "Harbor Owls"), ("  New  York \n", "New  York"),
    ("Mesa", "Mesa"), ("", ""),
    ("\u2003R\u00edo\u00a0", "R\u00edo"), ("\u00a0\u3000Zo\u200b", "Zo\u200b"),
])
def test_trim_unicode(spark, raw, want):
    assert one(spark, C.trim_unicode, raw) == want


@pytest.mark.parametrize("esd,want", [
    ("20240115003000", dt.datetime(2024, 1, 15, 0, 30)),
    ("x", None), (None, None), ("2024011500300", None), ("20240230120000", None),
    ("202401150030000", None),
])
def test_parse_game_time(spark, esd, want):
    assert one(spark, C.parse_game_time, esd) == want


@pytest.mark.parametrize("raw,want", [
    (" 98 ", 98), ("+7", 7), ("-3", -3), ("", None), ("NA", None), ("1.5", None),
    ("2147483648", None), (" 110\t", 110),
])
def test_cast_score(spark, raw, want):
    assert one(spark, C.cast_score, raw) == want


def test_cast_score_reads_its_text_once(spark):
    """The text may be a costly expression, so the plan names it once; odd white space and digits count as before."""
    texts = {"\u3000-7\u0085\n": -7, "7\u200b": None, "\u0663": None, "1\n2": None, "+": None, " \t": None, "-2147483649": None, None: None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    found = df.select("t", C.cast_score(F.upper("t")).alias("n"))
    assert {r.t: r.n for r in found.collect()} == texts
    assert found._jdf.queryExecution().optimizedPlan().toString().count("upper(") == 1


@pytest.mark.parametrize("status,dropped", [
    ("Postp.", True), ("Postponed", True), ("Postp", False), ("postp.", False),
    (None, False), ("FT", False),
])
def test_postponed_pattern(spark, status, dropped):
    assert one(spark, C.is_postponed, status) is dropped


@pytest.mark.parametrize("hscore,completed,unplayed", [
    ("98", True, False), ("", False, True), ("NA", False, False),
    ("None", False, False), (None, False, False), (" ", True, False),
])
def test_completed_and_unplayed(spark, hscore, completed, unplayed):
    assert one(spark, C.is_completed, hscore) is completed
    assert one(spark, C.is_unplayed, hscore) is unplayed


def test_natural_key_collides_but_typed_key_does_not(spark):
    ts = dt.datetime(2024, 1, 1, 19, 0)
    df = spark.createDataFrame([(ts, "AB", "C"), (ts, "A", "BC"), (ts, None, "C")],
                               "t timestamp, h string, a string")
    keys = [r[0] for r in df.select(C.natural_key(F.col("t"), F.col("h"), F.col("a"))).collect()]
    assert keys == ["2024-01-01 19:00:00ABC", "2024-01-01 19:00:00ABC", None]
    assert df.select("t", "h", "a").distinct().count() == 3


@pytest.mark.parametrize("utc,local,text", [
    (dt.datetime(2021, 2, 28, 0, 0), dt.datetime(2021, 2, 27, 19, 0), "2021-02-27 19:00"),
    (dt.datetime(2021, 3, 14, 7, 0), dt.datetime(2021, 3, 14, 3, 0), "2021-03-14 03:00"),
    (dt.datetime(2024, 3, 15, 2, 0, 59), dt.datetime(2024, 3, 14, 22, 0, 59), "2024-03-14 22:00"),
])
def test_eastern_time(spark, utc, local, text):
    assert one(spark, TM.to_local_time, utc, "timestamp") == local
    assert one(spark, TM.format_game_time, utc, "timestamp") == text


def test_to_day_is_utc(spark):
    assert one(spark, TM.to_day, dt.datetime(2024, 3, 15, 0, 30), "timestamp") == \
        dt.date(2024, 3, 15)


@pytest.mark.parametrize("p,text", [
    (0.8887, "88.87%"), (0.392, "39.2%"), (0.61, "61.0%"), (0.5, "50.0%"),
    (0.00004, "0.0%"), (0.99999, "100.0%"), (0.123456, "12.35%"), (None, None),
])
def test_format_probability(spark, p, text):
    assert one(spark, FMT.format_probability, p, "double") == text


@pytest.mark.parametrize("hits,n,text", [
    (115, 200, "57%"), (51, 50, "102%"), (0, 50, "0%"), (25, 50, "50%"), (1, 8, "12%"),
])
def test_format_accuracy(spark, hits, n, text):
    assert one(spark, FMT.format_accuracy, hits / n, "double") == text


def test_labels(spark):
    df = spark.createDataFrame([(100, 100, 0.5), (101, 99, 0.49), (None, 3, None)],
                               "h int, a int, p double")
    got = df.select(LB.home_win(F.col("h"), F.col("a")).alias("y"),
                    LB.predicted_winner(F.col("p")).alias("w")).collect()
    assert [(r.y, r.w) for r in got] == [(0, 1), (1, 0), (0, 0)]
