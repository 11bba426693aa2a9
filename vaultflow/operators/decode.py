"""Decode change messages into typed change events, and set aside the bad ones.

A message is a *valid event* when its topic is ``postgres.public.<table>`` for a
source table, its value is UTF-8 JSON with ``payload.op`` in c, r, u, d, and
its row image (``payload.after``, or ``payload.before`` for a delete) has every
column of the table with the right JSON type: integers for ids, counts,
prices, day counts and microsecond timestamps, strings for text.  Only the
non-key columns of a delete image may be null.

The value is parsed once into a ``VARIANT``; ``schema_of_variant`` then gives
the exact JSON type of each field, so an id sent as ``"x123"`` or a name sent
as a number is rejected rather than silently converted.  Everything is a
narrow, per-row projection; the one shuffle removes exact repeats of a message
(same topic, partition and offset) and runs on the small decoded rows, not on
the raw bytes.

Decoded events carry the *wire* form of every column (``WIRE_COLUMNS``): ids,
counts and prices as longs, dates as day counts, timestamps as microseconds,
text as is.  Conversion to Spark types happens where a table is rebuilt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultflow.functions.temporal import millis_to_instant
from vaultflow.model import (
    HEARTBEAT_TOPIC,
    INT,
    SOURCE_TABLES,
    TEXT,
    TOPIC_PREFIX,
    SourceTable,
    wire_columns,
    wire_type,
)

OPS = ("c", "r", "u", "d")
MESSAGE_ID = ["topic", "partition", "offset"]
WIRE_COLUMNS = wire_columns()
EVENT_COLUMNS = ["topic", "partition", "offset", "table_name", "op", "entity_key", "commit_ts", "arrival_ts"]

REASONS = ("heartbeat", "tombstone", "not_utf8", "bad_json", "bad_event")

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1

# A number that messages do not have, to mark the end of a list.
_LAST = "7046029254386353131"


def _table_name(topic: Column, tables: tuple[SourceTable, ...]) -> Column:
    mapping = F.create_map(*[x for t in tables for x in (F.lit(t.topic), F.lit(t.name))])
    return mapping[topic]


def _has_columns_of_own_table(image: Column, tables: tuple[SourceTable, ...]) -> Column:
    """Whether an image has every column of the message's own table with its type, or null outside the key of a delete.

    The types are found for the whole image at once, and the table's columns are looked up
    as data: a check written out per column or table would be more code than the JVM
    compiles, and slow for every message.
    """
    types = F.transform_values(F.try_variant_get(image, "$", "map<string,variant>"), lambda _name, field: F.schema_of_variant(field))
    expected = F.create_map(*[x for t in tables for x in (F.lit(t.name), _expected_types(t))])[F.col("table_name")]
    is_null = lambda c: (F.col("op") == "d") & ~c["is_key"] & (types[c["name"]] == "VOID")
    return F.coalesce(F.forall(expected, lambda c: F.coalesce((types[c["name"]] == c["type"]) | is_null(c), F.lit(False))), F.lit(False))


def _in_int_range(tables: tuple[SourceTable, ...]) -> Column:
    """Whether the values of the 32-bit columns of the message's own table fit."""
    fits = F.lit(True)
    for t in tables:
        for name in (n for n, kind in t.columns if kind == INT):
            fits = fits & ((F.col("table_name") != F.lit(t.name)) | F.coalesce(F.col(f"_v_{name}").between(_INT_MIN, _INT_MAX), F.lit(True)))
    return fits


def _json_type(kind: str) -> str:
    return "STRING" if kind == TEXT else "BIGINT"


def _expected_types(table: SourceTable) -> Column:
    """The JSON type of each column, and whether it belongs to the key."""
    columns = [F.struct(F.lit(n).alias("name"), F.lit(_json_type(k)).alias("type"), F.lit(n in table.key).alias("is_key")) for n, k in table.columns]
    return F.array(*columns)


def _usual_schema(table: SourceTable, keys_only: bool) -> str:
    """The schema of an image with exactly the table's columns, with nulls outside the key if ``keys_only``."""
    types = {n: "VOID" if keys_only and n not in table.key else _json_type(k) for n, k in table.columns}
    return f"OBJECT<{', '.join(f'{n}: {types[n]}' for n in sorted(types))}>"


def _is_usual_image(tables: tuple[SourceTable, ...]) -> Column:
    """Whether an image has just the columns and types that its table's messages normally have."""
    full = _per_table(tables, lambda t: F.col("_schema") == F.lit(_usual_schema(t, False)))
    deleted = _per_table(tables, lambda t: F.col("_schema") == F.lit(_usual_schema(t, True)))
    return F.coalesce(full | ((F.col("op") == "d") & deleted), F.lit(False))


def _per_table(tables: tuple[SourceTable, ...], build) -> Column:
    expr = None
    for t in tables:
        cond = F.col("table_name") == F.lit(t.name)
        expr = F.when(cond, build(t)) if expr is None else expr.when(cond, build(t))
    return expr


def entity_key_of(table: SourceTable, prefix: str = "") -> Column:
    """Primary-key values in wire form (decimal text), joined by '|' in key order."""
    return F.concat_ws("|", *[F.col(prefix + k).cast("string") for k in table.key])


def _boxed(text: str) -> Column:
    """A text parsed as the first element of a list that ends with ``_LAST``; null if that is no JSON."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f",{_LAST}]")))


def _is_one_value(text: str, boxed: Column) -> Column:
    """Whether a text is a single JSON value, given the text as parsed by ``_boxed``.

    The parser stops after the first value, so the value is boxed: text behind it breaks
    the list, closes it early or adds to it, and the second element is not ``_LAST``.
    Only a text that has that number itself could imitate the end of the list, and is
    parsed as an object's field as well.
    """
    alone = F.coalesce(F.try_variant_get(boxed, "$[1]", "string") == F.lit(_LAST), F.lit(False))
    field = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return alone & (~F.contains(text, F.lit(_LAST)) | field)


def _needed_columns(tables: tuple[SourceTable, ...]) -> list[tuple[str, str]]:
    names = {c for t in tables for c in t.column_names}
    return [(n, k) for n, k in WIRE_COLUMNS if n in names]


def classify_messages(messages: DataFrame, tables: tuple[SourceTable, ...] = SOURCE_TABLES) -> DataFrame:
    """Every message with its table, a rejection reason (null when valid) and its decoded fields.

    Only the columns of ``tables`` are extracted; the fields of a rejected
    message are meaningless.  Rows are not de-duplicated here; see
    ``valid_events`` and ``quarantined``.  Each step is its own projection so
    that the per-row work (one JSON parse, one lookup per field) is shared by
    the checks and the outputs instead of being repeated inside each of them.
    """
    needed = _needed_columns(tables)
    raw = messages.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("arrival_ts"),
        _table_name(F.col("topic"), tables).alias("table_name"),
        F.col("value").isNull().alias("_tombstone"),
        F.col("value").cast("string").alias("_text"),
    )
    meta = ["topic", "partition", "offset", "arrival_ts", "table_name", "_tombstone"]
    parsed = (
        raw.select(*meta, F.coalesce(F.is_valid_utf8("_text"), F.lit(True)).alias("_utf8"), "_text")
        .select(*meta, "_utf8", "_text", F.when(F.col("_utf8"), _boxed("_text")).alias("_boxed"))
        .select(*meta, "_utf8", F.when(_is_one_value("_text", F.col("_boxed")), F.col("_boxed")).alias("_boxed"))
    )
    # fields are read where they lie in the parsed message: taking out its payload first would copy all of it
    boxed = F.col("_boxed")
    with_op = parsed.select(
        *meta,
        "_utf8",
        boxed.isNull().alias("_unparsed"),
        F.try_variant_get(boxed, "$[0].payload.op", "string").alias("op"),
        F.try_variant_get(boxed, "$[0].payload.source.ts_ms", "bigint").alias("_commit_ms"),
        "_boxed",
    )
    flags = ["_utf8", "_unparsed", "op", "_commit_ms"]
    before, after = (F.variant_get(boxed, f"$[0].payload.{image}", "variant") for image in ("before", "after"))
    with_image = with_op.select(*meta, *flags, F.when(F.col("op") == "d", before).otherwise(after).alias("_img"))
    img = F.col("_img")
    fields = ", ".join(f"{name}: {'string' if kind == TEXT else 'bigint'}" for name, kind in needed)
    with_values = with_image.select(
        *meta, *flags, "_img", F.schema_of_variant(img).alias("_schema"), F.try_variant_get(img, "$", f"struct<{fields}>").alias("_values")
    )
    values = [F.col(f"_values.{name}").alias(f"_v_{name}") for name, _ in needed]
    # nearly every image has the usual schema; only the others are looked at column by column
    judged_image = with_values.select(*meta, *flags, "_img", _is_usual_image(tables).alias("_usual"), *values)
    image_ok = F.when(F.col("_usual"), F.lit(True)).otherwise(_has_columns_of_own_table(img, tables)).alias("_image_ok")
    typed = judged_image.select(*meta, *flags, image_ok, *[f"_v_{name}" for name, _ in needed])
    # A string op found at $.payload.op implies that payload is a JSON object.
    event_ok = F.coalesce(F.col("op").isin(*OPS), F.lit(False)) & F.col("_image_ok") & _in_int_range(tables)
    reason = (
        F.when(F.col("topic") == F.lit(HEARTBEAT_TOPIC), F.lit("heartbeat"))
        .when(F.col("_tombstone"), F.lit("tombstone"))
        .when(~F.col("_utf8"), F.lit("not_utf8"))
        .when(F.col("_unparsed"), F.lit("bad_json"))
        .when(~event_ok, F.lit("bad_event"))
    )
    judged = typed.select(
        "topic", "partition", "offset", "arrival_ts", "table_name", "op", "_commit_ms",
        reason.alias("reason"), *[f"_v_{name}" for name, _ in needed],
    )
    return judged.select(
        "topic",
        "partition",
        "offset",
        "table_name",
        "reason",
        "op",
        _per_table(tables, lambda t: entity_key_of(t, "_v_")).alias("entity_key"),
        millis_to_instant("_commit_ms").alias("commit_ts"),
        "arrival_ts",
        *[F.col(f"_v_{name}").cast(wire_type(kind)).alias(name) for name, kind in needed],
    )


def distinct_messages(decoded: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per message id, dealt over ``partitions`` if given, or else as the session has it.

    Repeats are rare, so rows are brought together first: looking for repeats before the
    shuffle as well would sort all that a task has decoded, and find next to nothing.
    The other columns travel as one value, which is much less work than one aggregate each.
    """
    others = [c for c in decoded.columns if c not in MESSAGE_ID]
    dealt = decoded.repartition(partitions, *MESSAGE_ID) if partitions else decoded.repartition(*MESSAGE_ID)
    first = dealt.groupBy(*MESSAGE_ID).agg(F.first(F.struct(*others)).alias("_first"))
    return first.select(*[c if c in MESSAGE_ID else F.col(f"_first.{c}").alias(c) for c in decoded.columns])


def _topics_filter(messages: DataFrame, topics: list[str]) -> DataFrame:
    return messages.filter(F.col("topic").isin(*topics))


def valid_events(messages: DataFrame, tables: tuple[SourceTable, ...] = SOURCE_TABLES) -> DataFrame:
    """One row per distinct valid event of the given tables: event columns plus wire columns.

    The topic filter reaches the Parquet scan, so decoding one table reads only
    that table's messages.  Exact repeats are removed before the validity
    filter: a filter on the decoded reason cannot be pushed below that
    aggregate, so each message is parsed once.
    """
    scoped = _topics_filter(messages, [t.topic for t in tables])
    columns = [*EVENT_COLUMNS, "reason", *[n for n, _ in _needed_columns(tables)]]
    decoded = distinct_messages(classify_messages(scoped, tables).select(*columns))
    return decoded.filter(F.col("reason").isNull() & F.col("table_name").isNotNull()).drop("reason")


def quarantined(messages: DataFrame, tables: tuple[SourceTable, ...] = SOURCE_TABLES) -> DataFrame:
    """One row per distinct message of the table and heartbeat topics that is not a valid event."""
    scoped = _topics_filter(messages, [t.topic for t in tables] + [HEARTBEAT_TOPIC])
    return (
        classify_messages(scoped, tables)
        .select("topic", "partition", "offset", "reason", "arrival_ts")
        .dropDuplicates(MESSAGE_ID)
        .filter(F.col("reason").isNotNull())
    )


def decoded_events(messages: DataFrame) -> DataFrame:
    """The public shape of decoded events: message id, table, op, entity key and times."""
    return valid_events(messages).select(*EVENT_COLUMNS)


def is_source_topic(topic: Column) -> Column:
    return topic.startswith(TOPIC_PREFIX)
