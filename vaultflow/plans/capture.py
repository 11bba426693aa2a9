"""Jobs over the raw change-message log: decoding, quarantine, routing and capture monitoring."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.window import Window

from vaultflow.functions.temporal import MICROS_PER_DAY, days_to_date, floor_div, instant_micros, utc_date
from vaultflow.model import PURCHASE_ITEMS, PURCHASES, SOURCE_TABLES
from vaultflow.operators import decode, topics
from vaultflow.operators.state import dump_feed
from vaultflow.plans.common import SourceData


def decode_change_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Typed change events: one per distinct valid message of the nine source tables."""
    return decode.decoded_events(SourceData(spark, folder).messages())


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of the table and heartbeat topics that are not valid events, with the first reason that applies."""
    return decode.quarantined(SourceData(spark, folder).messages())


def route_topics_to_tables(spark: SparkSession, folder: str, include: str = topics.DEFAULT_INCLUDE) -> DataFrame:
    """Each topic with the source table whose loader handles it (null when ignored) and its message count."""
    return topics.route_topics(SourceData(spark, folder).messages(), include)


def rewrite_topic_names(
    spark: SparkSession,
    folder: str,
    regex: str = topics.DEFAULT_REWRITE_REGEX,
    replacement: str = topics.DEFAULT_REWRITE_REPLACEMENT,
) -> DataFrame:
    """Each topic after the capture's renaming rule (whole-name match; others unchanged)."""
    return topics.rewrite_topics(SourceData(spark, folder).messages(), regex, replacement)


def classify_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid event labelled insert/update/delete/snapshot, and whether its entity is new.

    An event is new when the dump has no row with its key and no earlier event
    (commit time, then offset) of the same table has it.  The first event per
    key comes from a partial ``min`` aggregate, not a window, so a key with
    very many events is reduced on the map side.
    """
    src = SourceData(spark, folder)
    events = src.events()
    first = events.groupBy("table_name", "entity_key").agg(
        F.min(F.struct("commit_ts", "offset", "partition")).alias("_first")
    )
    dumped = reduce(
        DataFrame.unionByName,
        [dump_feed(src.dump(t), t, src.dump_at).select(F.lit(t.name).alias("table_name"), "entity_key") for t in SOURCE_TABLES],
    ).distinct()
    labelled = (
        events.join(first, ["table_name", "entity_key"], "left")
        .join(dumped.withColumn("_in_dump", F.lit(True)), ["table_name", "entity_key"], "left")
    )
    change = (
        F.when(F.col("op") == "c", "insert")
        .when(F.col("op") == "u", "update")
        .when(F.col("op") == "d", "delete")
        .when(F.col("op") == "r", "snapshot")
    )
    is_first = F.struct("commit_ts", "offset", "partition") == F.col("_first")
    return labelled.select(
        "topic",
        "partition",
        "offset",
        "table_name",
        change.alias("change"),
        (is_first & F.col("_in_dump").isNull()).alias("is_new_key"),
    )


def offset_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: offset range held, distinct messages, and offsets missing in the range."""
    msgs = SourceData(spark, folder).messages().select("topic", "partition", "offset").dropDuplicates()
    return (
        msgs.groupBy("topic", "partition")
        .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count(F.lit(1)).alias("messages"))
        .withColumn("missing", F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages"))
    )


def duplicate_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic: rows, distinct messages, exact repeats, and messages re-sent under new offsets.

    Re-sent copies are found by grouping distinct messages on SHA-256 digests of
    key and value within a topic partition; only the digests are shuffled.
    """
    msgs = SourceData(spark, folder).messages()
    per_topic = msgs.groupBy("topic").agg(F.count(F.lit(1)).alias("rows"))
    distinct = msgs.select(
        "topic", "partition", "offset", F.sha2("key", 256).alias("_k"), F.sha2("value", 256).alias("_v")
    ).dropDuplicates(["topic", "partition", "offset"])
    counted = distinct.groupBy("topic").agg(F.count(F.lit(1)).alias("messages"))
    resent = (
        distinct.filter(F.col("_v").isNotNull())
        .groupBy("topic", "partition", "_k", "_v")
        .agg((F.count(F.lit(1)) - 1).alias("_extra"))
        .groupBy("topic")
        .agg(F.sum("_extra").alias("resent"))
    )
    return (
        per_topic.join(counted, "topic")
        .join(resent, "topic", "left")
        .select(
            "topic",
            "rows",
            "messages",
            (F.col("rows") - F.col("messages")).alias("exact_repeats"),
            F.coalesce(F.col("resent"), F.lit(0)).cast("long").alias("resent"),
        )
    )


def capture_lag_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and UTC commit date: events, and max/average seconds from commit to arrival."""
    events = SourceData(spark, folder).events()
    lag = (instant_micros("arrival_ts") - instant_micros("commit_ts")) / F.lit(1_000_000.0)
    return (
        events.select("table_name", utc_date("commit_ts").alias("commit_date"), lag.alias("_lag"))
        .groupBy("table_name", "commit_date")
        .agg(F.count(F.lit(1)).alias("events"), F.max("_lag").alias("max_lag_s"), F.avg("_lag").alias("avg_lag_s"))
    )


def late_purchase_events(
    spark: SparkSession, folder: str, mart_runs_at: _dt.time = _dt.time(4, 55)
) -> DataFrame:
    """Purchase header and line events that arrived after the daily mart of their business date ran.

    A header's business date is the date of its own image; a line's is the date
    of its purchase's last header image in event order.  The mart for day D runs
    at D + 1 day plus ``mart_runs_at`` (UTC).
    """
    src = SourceData(spark, folder)
    headers = src.events(PURCHASES)
    lines = src.events(PURCHASE_ITEMS)
    header_day = days_to_date(floor_div("purchase_date", MICROS_PER_DAY))
    header_rows = headers.filter(F.col("op").isin("c", "u")).select(
        "topic", "partition", "offset", "purchase_id", header_day.alias("business_date"), "arrival_ts"
    )
    last_header = (
        headers.filter(F.col("op") != "d")
        .groupBy("purchase_id")
        .agg(F.max_by(F.col("purchase_date"), F.struct("commit_ts", "offset", "partition")).alias("purchase_date"))
        .select("purchase_id", header_day.alias("business_date"))
    )
    line_rows = lines.join(last_header, "purchase_id", "inner").select(
        "topic", "partition", "offset", "purchase_id", "business_date", "arrival_ts"
    )
    run_offset = mart_runs_at.hour * 3600 + mart_runs_at.minute * 60 + mart_runs_at.second
    deadline_micros = (
        F.unix_date(F.col("business_date")).cast("long") + 1
    ) * F.lit(86_400_000_000) + F.lit(run_offset * 1_000_000)
    all_rows = header_rows.unionByName(line_rows)
    return all_rows.filter(instant_micros("arrival_ts") > deadline_micros)


def capture_silence_gaps(spark: SparkSession, folder: str, threshold_s: float = 3600.0) -> DataFrame:
    """Stretches of arrival time longer than ``threshold_s`` with no message at all (heartbeats included).

    Arrival times are bucketed into slots of the threshold's width.  Inside a
    slot no two consecutive arrivals can be more than the threshold apart, so a
    gap can only run from the last arrival of a non-empty slot to the first
    arrival of the next non-empty slot.  The neighbour search therefore runs
    over one (min, max) row per slot, whose number is bounded by the time span,
    not by the data.
    """
    msgs = SourceData(spark, folder).messages()
    return silence_gaps(msgs.select(F.col("timestamp").alias("ts")), threshold_s)


def slots_of_arrivals(arrivals: DataFrame, threshold_s: float) -> DataFrame:
    """First and last arrival (``ts``), in microseconds, of every slot of the threshold's width that has one."""
    width = max(int(threshold_s * 1_000_000), 1)
    micros = instant_micros("ts")
    return (
        arrivals.filter(F.col("ts").isNotNull())
        .select((micros - F.pmod(micros, F.lit(width))).alias("_slot"), micros.alias("_us"))
        .groupBy("_slot")
        .agg(F.min("_us").alias("_first"), F.max("_us").alias("_last"))
    )


def gaps_between_slots(slots: DataFrame, threshold_s: float) -> DataFrame:
    nxt = F.lead("_first").over(Window.orderBy("_slot"))
    gaps = slots.select("_last", nxt.alias("_next")).filter(
        F.col("_next").isNotNull() & ((F.col("_next") - F.col("_last")) > F.lit(threshold_s * 1_000_000))
    )
    return gaps.select(
        F.timestamp_micros("_last").alias("gap_start"),
        F.timestamp_micros("_next").alias("gap_end"),
        ((F.col("_next") - F.col("_last")) / F.lit(1_000_000.0)).alias("gap_s"),
    )


def silence_gaps(arrivals: DataFrame, threshold_s: float) -> DataFrame:
    return gaps_between_slots(slots_of_arrivals(arrivals, threshold_s), threshold_s)
