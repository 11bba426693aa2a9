"""Emit change messages from table states: snapshot reads of a dump, and diffs between two states.

A dump can then be loaded through the same path as captured changes, and
two table states can be turned into the inserts, updates and deletes that
log-based capture would have sent.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultflow.functions.temporal import instant_lit
from vaultflow.model import SourceTable
from vaultflow.operators.ranking import global_row_numbers
from vaultflow.operators.state import to_wire

_JSON_KEEP_NULLS = {"ignoreNullFields": "false"}


def snapshot_messages(
    rows: DataFrame, table: SourceTable, base_offset: int = 0, snapshot_at: _dt.datetime = _dt.datetime(2026, 3, 1)
) -> DataFrame:
    """One snapshot-read message (op 'r') per distinct row, offsets in primary-key order from ``base_offset``.

    Offsets come from distributed row numbers over the key order, not from a
    single-partition window.
    """
    distinct = rows.select(*table.column_names).distinct()
    numbered = global_row_numbers(distinct, list(table.key))
    ts_ms = int(snapshot_at.replace(tzinfo=_dt.timezone.utc).timestamp() * 1000)
    after = F.struct(*[to_wire(table, c).alias(c) for c in table.column_names])
    key = F.struct(*[F.col(k) if table.kind(k) != "ts" else to_wire(table, k).alias(k) for k in table.key])
    payload = F.struct(
        F.lit(None).cast(after_type(table)).alias("before"),
        after.alias("after"),
        F.lit("r").alias("op"),
        F.struct(F.lit(table.name).alias("table"), F.lit(ts_ms).alias("ts_ms")).alias("source"),
    )
    return numbered.select(
        F.to_json(key).cast("binary").alias("key"),
        F.to_json(F.struct(payload.alias("payload")), _JSON_KEEP_NULLS).cast("binary").alias("value"),
        F.lit(table.topic).alias("topic"),
        F.lit(0).alias("partition"),
        (F.lit(base_offset) + F.col("row_number") - 1).alias("offset"),
        instant_lit(snapshot_at).alias("timestamp"),
    )


def after_type(table: SourceTable) -> str:
    fields = ", ".join(f"{c}: {'string' if table.kind(c) == 'text' else 'bigint'}" for c in table.column_names)
    return f"struct<{fields}>"


def diff_events(old: DataFrame, new: DataFrame, table: SourceTable) -> DataFrame:
    """Per key that differs between two states: op c (only new), d (only old) or u with the changed columns."""
    key = list(table.key)
    others = [c for c in table.column_names if c not in key]
    o = old.select(*key, *[F.col(c).alias(f"_o_{c}") for c in others]).withColumn("_in_old", F.lit(True))
    n = new.select(*key, *[F.col(c).alias(f"_n_{c}") for c in others]).withColumn("_in_new", F.lit(True))
    both = o.join(n, key, "full_outer")
    changed = F.filter(
        F.array(*[F.when(~F.col(f"_o_{c}").eqNullSafe(F.col(f"_n_{c}")), F.lit(c)) for c in table.column_names if c in others]),
        lambda x: x.isNotNull(),
    )
    op = F.when(F.col("_in_old").isNull(), "c").when(F.col("_in_new").isNull(), "d").when(F.size(changed) > 0, "u")
    return both.select(*key, op.alias("op"), F.when(op == "u", changed).alias("changed_columns")).filter(F.col("op").isNotNull())


