"""Change feeds and the state rule.

A *change feed* of a source table is its dump rows, read as snapshot events at
the instant the dump was taken, followed by the table's valid change events.
Every row is in wire form (see ``decode``) plus:

  op, commit_ts, partition, offset, arrival_ts, load_date, entity_key, _src

``_src`` is 0 for dump rows and 1 for events.  *Event order* is
``(_src, commit_ts, offset, partition)``: the dump first, then events by commit
time and message offset.

The *state rule*: the table as of an instant is, per primary key, the image of
the last row in event order; a delete (op d) removes the key and a later
insert restores it.  It is computed as a ``max_by`` aggregate per key, which
Spark evaluates partially on each map task before the shuffle, so even a key
with a huge number of versions is reduced locally first; no window or sort of
a whole key group is needed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultflow.functions.temporal import (
    date_to_days,
    days_to_date,
    instant_lit,
    micros_to_ntz,
    ntz_to_micros,
    utc_date,
)
from vaultflow.model import DATE, DUMP_TAKEN_AT, INT, TS, SourceTable, wire_type
from vaultflow.operators.decode import entity_key_of

FEED_META = ["op", "commit_ts", "partition", "offset", "arrival_ts", "load_date", "entity_key", "_src"]


def event_order() -> Column:
    return F.struct(F.col("_src"), F.col("commit_ts"), F.col("offset"), F.col("partition"))


def to_wire(table: SourceTable, column: str) -> Column:
    """A typed dump column in wire form."""
    kind = table.kind(column)
    if kind == DATE:
        return date_to_days(column)
    if kind == TS:
        return ntz_to_micros(column)
    return F.col(column).cast(wire_type(kind))


def to_typed(table: SourceTable, column: str, prefix: str = "") -> Column:
    """A wire column in the table's declared type."""
    kind = table.kind(column)
    src = F.col(prefix + column)
    if kind == DATE:
        return days_to_date(src)
    if kind == TS:
        return micros_to_ntz(src)
    if kind == INT:
        return src.cast("int")
    return src


def dump_feed(dump: DataFrame, table: SourceTable, dump_at: _dt.datetime = DUMP_TAKEN_AT, distinct: bool = False) -> DataFrame:
    """Dump rows as snapshot events committed and loaded at ``dump_at``."""
    rows = dump.select(*table.column_names)
    if distinct:
        rows = rows.distinct()
    wire = rows.select(*[to_wire(table, c).alias(c) for c in table.column_names])
    return wire.select(
        *table.column_names,
        F.lit("r").alias("op"),
        instant_lit(dump_at).alias("commit_ts"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"),
        F.lit(None).cast("timestamp").alias("arrival_ts"),
        F.lit(dump_at.date()).alias("load_date"),
        entity_key_of(table).alias("entity_key"),
        F.lit(0).alias("_src"),
    )


def event_feed(events: DataFrame, table: SourceTable) -> DataFrame:
    """A table's valid events (from ``decode.valid_events``) as feed rows."""
    return events.filter(F.col("table_name") == F.lit(table.name)).select(
        *table.column_names,
        "op",
        "commit_ts",
        "partition",
        "offset",
        "arrival_ts",
        utc_date("arrival_ts").alias("load_date"),
        "entity_key",
        F.lit(1).alias("_src"),
    )


def change_feed(
    dump: DataFrame | None,
    events: DataFrame | None,
    table: SourceTable,
    dump_at: _dt.datetime = DUMP_TAKEN_AT,
    distinct_dump: bool = False,
) -> DataFrame:
    parts = []
    if dump is not None:
        parts.append(dump_feed(dump, table, dump_at, distinct_dump))
    if events is not None:
        parts.append(event_feed(events, table))
    feed = parts[0]
    for p in parts[1:]:
        feed = feed.unionByName(p)
    return feed


def restrict(feed: DataFrame, as_of: _dt.datetime | None = None, arrived_before: _dt.datetime | None = None) -> DataFrame:
    """Keep the dump and the events committed at or before ``as_of`` / arrived before ``arrived_before``."""
    if as_of is not None:
        feed = feed.filter((F.col("_src") == 0) | (F.col("commit_ts") <= instant_lit(as_of)))
    if arrived_before is not None:
        feed = feed.filter((F.col("_src") == 0) | (F.col("arrival_ts") < instant_lit(arrived_before)))
    return feed


def latest_per_key(feed: DataFrame, table: SourceTable, extra: list[str] | None = None) -> DataFrame:
    """Per primary key, the last feed row in event order, flattened (includes op)."""
    payload = list(dict.fromkeys([c for c in table.column_names if c not in table.key] + FEED_META + (extra or [])))
    last = feed.groupBy(*table.key).agg(F.max_by(F.struct(*payload), event_order()).alias("_last"))
    return last.select(*table.key, *[F.col(f"_last.{c}").alias(c) for c in payload])


def table_state(
    feed: DataFrame,
    table: SourceTable,
    as_of: _dt.datetime | None = None,
    arrived_before: _dt.datetime | None = None,
    wire: bool = False,
) -> DataFrame:
    """The rows present by the state rule, in the table's declared types (or wire form)."""
    last = latest_per_key(restrict(feed, as_of, arrived_before), table).filter(F.col("op") != "d")
    if wire:
        return last.select(*table.column_names)
    return last.select(*[to_typed(table, c).alias(c) for c in table.column_names])
