"""Column functions: hash keys, time conversions and spend groups on rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from vaultflow.functions.hashing import concat_hash, framed_hash, hub_key
from vaultflow.functions.temporal import (
    floor_micros_to_second,
    micros_to_ntz,
    ntz_to_micros,
    utc_date,
)


def test_hash_vectors(spark):
    row = spark.range(1).select(
        hub_key(F.lit(1)).alias("hub"),
        framed_hash(F.lit(1), F.lit(23)).alias("a"),
        framed_hash(F.lit(12), F.lit(3)).alias("b"),
        concat_hash(F.lit(1), F.lit(23)).alias("c1"),
        concat_hash(F.lit(12), F.lit(3)).alias("c2"),
        framed_hash(F.lit(None).cast("string"), F.lit("x")).alias("n"),
    ).first()
    assert row.hub == "c4ca4238a0b923820dcc509a6f75849b"
    assert row.a == "0535e93a28d79dc71f44f938d115c8ef"
    assert row.b == "dcb980b49d2a13a2ce02735b9836e0e1"
    assert row.c1 == row.c2, "the unframed scheme collides, which is why framing exists"
    assert row.n is not None


def test_time_conversions_are_exact(spark):
    df = spark.createDataFrame([(-1,), (1772323200000001,), (0,)], "us long")
    rows = df.select(
        "us",
        micros_to_ntz("us").alias("ts"),
        ntz_to_micros(micros_to_ntz("us")).alias("back"),
        micros_to_ntz(floor_micros_to_second("us")).alias("floored"),
    ).collect()
    by_us = {r.us: r for r in rows}
    assert by_us[-1].floored == dt.datetime(1969, 12, 31, 23, 59, 59)
    assert by_us[1772323200000001].ts == dt.datetime(2026, 3, 1, 0, 0, 0, 1)
    assert all(r.back == r.us for r in rows)


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        d = spark.range(1).select(utc_date(F.timestamp_millis(F.lit(1772683027706))).alias("d")).first().d
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert d == dt.date(2026, 3, 5)
