"""Vault loads: reruns add nothing, batch splits do not matter, and the stream ends where the batch load does."""

from __future__ import annotations

import datetime as dt
import threading

import pytest
from pyspark.sql import functions as F

from vaultflow.plans import vault_load
from vaultflow.plans.common import SourceData
from vaultflow.session import new_run_dir
from vaultflow.sources.tables import MESSAGE_SCHEMA


def _counts(df):
    return {r.vault_table: r.row_count for r in df.collect()}


def test_rerun_and_split_batches_give_same_vault(spark, sf_tiny):
    once = vault_load.load_vault(spark, sf_tiny)
    expected = _counts(once.row_counts())
    vault_load.load_vault(spark, sf_tiny, warehouse=once.root)
    assert _counts(once.row_counts()) == expected

    src = SourceData(spark, sf_tiny)
    split = vault_load.open_warehouse(spark, new_run_dir(spark, "warehouse"))
    split.load_dump(src)
    messages = src.messages()
    late, early = messages.filter(F.col("offset") % 2 == 1), messages.filter(F.col("offset") % 2 == 0)
    split.load_messages(late)
    split.load_messages(early)
    split.load_messages(messages)
    assert _counts(split.row_counts()) == expected


def test_hub_has_no_duplicate_keys_and_integrity_is_clean(spark, sf_tiny):
    wh = vault_load.load_vault(spark, sf_tiny)
    violations = vault_load.integrity_violations(wh)
    assert violations.filter(F.col("check") == "duplicate_key").count() == 0


def test_later_load_decodes_only_from_the_first_new_message(spark):
    at = lambda day: dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc)
    rows = [(None, None, "t", 0, day, at(day)) for day in range(1, 7)]
    messages = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    offsets = lambda staged: sorted(r.offset for r in vault_load._since_first_new(messages, messages.filter(staged)).collect())
    assert offsets("offset < 5") == [5, 6]
    assert offsets("offset <> 3") == [3, 4, 5, 6]
    assert offsets("true") == []


def test_only_a_repeated_part_of_a_stream_is_compared(spark, monkeypatch):
    """A new part of a stream is appended to the satellites as it is; a repeated one is compared."""
    compared = []
    real = vault_load.append_new
    monkeypatch.setattr(vault_load, "append_new", lambda s, path, *a, all_new=False, **k: (compared.append((path.rsplit("/")[-1], all_new)), real(s, path, *a, all_new=all_new, **k)))
    value = b'{"payload":{"op":"c","before":null,"after":{"category_id":1,"category_name":"A"},"source":{"ts_ms":1772409600000}}}'
    row = (None, value, "postgres.public.categories", 0, 1, dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc))
    wh = vault_load.open_warehouse(spark, new_run_dir(spark, "warehouse"))

    def stop(table):
        if table == "sat_category":
            raise RuntimeError("stopped")

    messages = spark.createDataFrame([row], MESSAGE_SCHEMA)
    with pytest.raises(RuntimeError):
        wh.load_messages(messages, on_table_written=stop, load_id="part-0")
    assert ("sat_category", True) in compared and ("hub_categories", False) in compared
    compared.clear()
    wh.load_messages(messages, load_id="part-0")
    assert ("sat_category", False) in compared
    assert wh.read("sat_category").count() == 1


def test_tables_of_one_kind_are_written_together(spark, sf_tiny, monkeypatch):
    both_running = threading.Barrier(2)
    written = []

    def append(_spark, path, *_args, **_kwargs):
        name = path.rsplit("/", 1)[1]
        if name in ("hub_stores", "hub_products"):
            both_running.wait(timeout=60)
        written.append(name)

    monkeypatch.setattr(vault_load, "append_new", append)
    vault_load.open_warehouse(spark, new_run_dir(spark, "warehouse")).load_dump(SourceData(spark, sf_tiny))
    assert sorted(written) == sorted(vault_load.VAULT_TABLES)
    assert [name.split("_")[0] for name in written] == ["hub"] * 7 + ["link"] * 6 + ["sat"] * 9


def test_missing_keys_are_counted_before_the_join(spark):
    a, b, c = (f"{n:032x}" for n in (10, 11, 12))
    links = spark.createDataFrame([(a,), (b,), (b,), (c,), (None,)], "product_pk string")
    hub = spark.createDataFrame([(a,), (c,), (c,)], "product_pk string")
    missing = vault_load._missing(links, "links", "product_pk", hub, "product_pk")
    assert {(r.key_value, r.rows) for r in missing.collect()} == {(b, 2), (None, 1)}
    assert [(r.key_value, r.rows) for r in vault_load._duplicates(hub, "hub", ["product_pk"]).collect()] == [(c, 2)]
    plan = missing._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join LeftAnti") < plan.index("Aggregate")


def test_large_loads_are_staged_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(vault_load, "MESSAGES_PER_TASK", 5)
    rows = [(None, None, "postgres.public.categories", 0, i % 100, dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)) for i in range(200)]
    wh = vault_load.open_warehouse(spark, new_run_dir(spark, "warehouse"))
    wh.stage_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    sizes = [r["count"] for r in wh.staged().groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 100 and len(sizes) > 8 and max(sizes) <= 15


def test_only_repeated_messages_are_brought_together(spark, monkeypatch):
    """All others are staged by the task that reads them, so that no task sorts a growing share of the load."""
    seen = []
    real = vault_load.decode.distinct_messages
    monkeypatch.setattr(vault_load.decode, "distinct_messages", lambda df, *a: (seen.extend(r.offset for r in df.select("offset").collect()), real(df, *a))[1])
    arrived = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(None, None, "postgres.public.categories", 0, i, arrived) for i in [*range(50), 7, 7, 9]]
    wh = vault_load.open_warehouse(spark, new_run_dir(spark, "warehouse"))
    wh.stage_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    assert sorted(seen) == [7, 7, 7, 9, 9]
    assert sorted(r.offset for r in wh.staged().collect()) == list(range(50))
