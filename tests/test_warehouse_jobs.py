"""The nightly run, the star schema, as-of reads, restatement and erasure against the jobs that read all messages."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vaultflow.model import PURCHASES
from vaultflow.plans import current, marts, nightly
from vaultflow.plans.common import SourceData
from vaultflow.plans.erasure import PERSONAL, erase_deleted_customers
from vaultflow.plans.restatement import category_gmv_restatement
from vaultflow.plans.stored_vault import build_star_schema, satellites_as_of
from vaultflow.plans.vault_load import load_vault, open_warehouse
from vaultflow.session import new_run_dir


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


@pytest.fixture(scope="module")
def loaded(spark, sf_tiny):
    return load_vault(spark, sf_tiny)


def test_nightly_run(spark, sf_tiny):
    src = SourceData(spark, sf_tiny)
    wh = open_warehouse(spark, new_run_dir(spark, "warehouse"))
    wh.load_dump(src)
    times = nightly.RUN_TIMES
    nightly.run_nightly(wh, src.messages(), times[0])
    published = rows(nightly.mart_rows(wh))
    nightly.run_nightly(wh, src.messages(), times[2])  # the second night is skipped
    both = rows(nightly.mart_rows(wh))
    assert set(published) < set(both)
    nightly.run_nightly(wh, src.messages(), times[2])
    assert rows(nightly.mart_rows(wh)) == both
    for run in (times[0], times[2]):
        day = run.date() - dt.timedelta(days=1)
        stored = spark.read.parquet(wh.mart_path("category_gmv")).filter(F.col("business_date") == F.lit(day))
        assert rows(stored, "category_name", "category_gmv") == rows(marts.category_gmv_daily(spark, sf_tiny, day), "category_name", "category_gmv")
        columns = ["customer_id", "customer_gmv", "customer_category", "customer_group"]
        stored = spark.read.parquet(wh.mart_path("customers_categories")).filter(F.col("run_date") == F.lit(run.date()))
        assert rows(stored, *columns) == rows(marts.customers_categories_daily(spark, sf_tiny, run), *columns)


def test_star_schema_has_the_sales_lines(spark, sf_tiny, loaded):
    fact = build_star_schema(loaded, SourceData(spark, sf_tiny).state(PURCHASES))
    columns = ["purchase_id", "product_id", "store_id", "customer_id", "purchase_date", "product_count", "amount"]
    assert rows(fact, *columns) == rows(current.current_sales_lines(spark, sf_tiny), *columns)
    # every attribute is that of some version of the entity
    names = loaded.read("sat_product").select("product_id", "product_name", "category_id").distinct()
    assert fact.filter("product_name is not null").join(names, ["product_id", "product_name", "category_id"], "left_anti").count() == 0


def test_satellites_as_of(loaded):
    """Against the same rule in plain Python."""
    at = dt.datetime(2026, 6, 1)
    got = {(r.satellite, r.pk): r for r in satellites_as_of(loaded, at).collect()}
    versions = loaded.read("sat_customer").collect()
    expected = {}
    for v in sorted(versions, key=lambda v: (v.effective_from, v.source_seq is not None, v.source_seq or 0)):
        if v.effective_from <= at:
            expected[v.customer_pk] = v
    assert {pk for sat, pk in got if sat == "sat_customer"} == set(expected)
    for pk, v in expected.items():
        r = got["sat_customer", pk]
        assert (r.hashdiff, r.effective_from, r.is_deleted, r.source_seq) == (v.customer_hashdiff, v.effective_from, v.is_deleted, v.source_seq)
    changes = {}
    for v in sorted(loaded.read("sat_product_price").collect(), key=lambda v: (v.source_seq is not None, v.source_seq or 0)):
        changes.setdefault(v.product_pk, {})[v.price_change_ts] = v
    for pk, by_time in changes.items():
        in_force = [v for t, v in sorted(by_time.items()) if v.effective_from <= at and not v.is_deleted]
        assert (got["sat_product_price", pk].hashdiff if in_force else None) == (in_force[-1].hashdiff if in_force else None)


def test_restatement_equals_the_single_runs(spark, sf_tiny):
    start, end = dt.date(2026, 4, 16), dt.date(2026, 4, 19)
    warehouse = new_run_dir(spark, "warehouse")
    changed = category_gmv_restatement(spark, sf_tiny, start, end, warehouse)
    final = {(r.business_date, r.category_name): r.category_gmv for r in marts.category_gmv_backfill(spark, sf_tiny, start=start, end=end).collect()}
    expected = set()
    for day in (start + dt.timedelta(days=i) for i in range(4)):
        published = {r.category_name: r.category_gmv for r in marts.category_gmv_daily(spark, sf_tiny, day).collect()}
        for name in set(published) | {n for d, n in final if d == day}:
            old, new = published.get(name, 0), final.get((day, name), 0)
            expected |= {(day, name, old, new, new - old)} if old != new else set()
    assert expected and {tuple(r) for r in changed.collect()} == expected
    assert {r[0] for r in spark.read.parquet(f"{warehouse}/presentation/category_gmv").select("business_date").distinct().collect()} == {e[0] for e in expected}


def test_erasure_lasts(spark, sf_tiny):
    wh = load_vault(spark, sf_tiny)
    before = rows(wh.read("sat_customer"))
    gone = {r.customer_id for r in current.deleted_entities(spark, sf_tiny).filter("table_name = 'customers'").select(F.col("entity_key").cast("long").alias("customer_id")).collect()}
    erase_deleted_customers(wh)
    after = wh.read("sat_customer")
    assert gone and {r.customer_id for r in after.filter("customer_hashdiff is null").collect()} == gone
    others = [c for c in after.columns if c not in PERSONAL]
    assert rows(after, *others) == sorted((tuple(r[i] for i, c in enumerate(after.columns) if c in others) for r in before), key=repr)
    kept = lambda df: rows(df.filter(~F.col("customer_id").isin(*gone)))
    assert all(row in set(before) for row in kept(after))
    assert wh.staged().filter(F.col("customer_id").isin(*gone) & (F.col("table_name") == "customers") & F.col("customer_phone").isNotNull()).count() == 0
    once = rows(after)
    wh.load_messages(SourceData(spark, sf_tiny).messages())
    load_vault(spark, sf_tiny, warehouse=wh.root)
    erase_deleted_customers(wh)
    assert rows(wh.read("sat_customer")) == once
