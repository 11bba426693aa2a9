"""Customer metrics on sales lines made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from vaultflow.plans.analytics import rfm_metrics


def test_customer_metrics_read_the_sales_lines_once(spark):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def amount(value):
        reads.add(1)
        return value

    rows = [(1, 10, 5), (1, 10, 7), (1, 11, 1), (2, 12, 4)]
    lines = spark.createDataFrame(rows, "customer_id long, purchase_id long, value long")
    lines = lines.withColumn("purchase_date", F.lit(dt.datetime(2026, 6, 30)).cast("timestamp_ntz")).withColumn("amount", amount("value"))
    metrics = rfm_metrics(lines, dt.date(2026, 7, 1))
    for _ in range(3):
        assert sorted(map(tuple, metrics.collect())) == [(1, 1, 2, 13), (2, 1, 1, 4)]
    assert reads.value == len(rows)
