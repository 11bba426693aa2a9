"""Loading the Data Vault: dump first, then change messages, into hubs, links and satellites.

Layout under a warehouse folder::

    staging/messages            every distinct message, decoded, with its rejection reason,
                                in one folder per load and source table
    staging/loads               which loads have reached the vault
    dwh_detailed/quarantine     messages set aside, with the reason
    dwh_detailed/<vault table>  7 hubs, 6 links, 9 satellites

Messages are decoded once into ``staging/messages``; every loader then reads
the decoded rows of its own table (a partition of the staging table), so the
JSON is parsed once per load however many vault tables a message feeds.  A load
stages only messages that no earlier one has staged, decodes none that arrived before
the first of them, and takes over what an earlier one staged but did not finish.

Every write appends only rows whose key is not stored yet.  Rerunning a load,
retrying a failed one, or loading the same messages split into other batches
therefore ends in the same tables (load dates aside).
"""

from __future__ import annotations

import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.model import SOURCE_TABLES, TABLES_BY_NAME
from vaultflow.operators import decode
from vaultflow.operators.state import change_feed
from vaultflow.operators.vault import (
    HUBS,
    HUBS_BY_NAME,
    LINKS,
    LINKS_BY_NAME,
    SATELLITES,
    SATS_BY_NAME,
    VAULT_TABLES,
    append_new,
    hub_rows,
    link_rows,
    new_rows,
    read_stored,
    sat_rows,
)
from vaultflow.plans.common import SourceData
from vaultflow.session import new_run_dir, scratch_root
from vaultflow.sources.tables import MESSAGE_SCHEMA

# Tables of one kind that are written at the same time; most are too small to keep a cluster busy alone.
WRITES_AT_ONCE = 4

# Repeated messages that one task sorts when staging, about 1 KB of memory each.
MESSAGES_PER_TASK = 250_000

# Hashes of message ids that one task compares, and how many repeated ones are sent to every task.
IDS_PER_TASK = 500_000
REPEATS_TO_SEND = 1_000_000

STAGED_COLUMNS = [*decode.EVENT_COLUMNS, "reason", *[n for n, _ in decode.WIRE_COLUMNS]]


class Warehouse:
    """Paths of one warehouse folder and the append-only writers for it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def vault_path(self, table: str) -> str:
        return f"{self.root}/dwh_detailed/{table}"

    def mart_path(self, table: str) -> str:
        return f"{self.root}/presentation/{table}"

    @property
    def staging_path(self) -> str:
        return f"{self.root}/staging/messages"

    def read(self, table: str) -> DataFrame | None:
        return read_stored(self.spark, self.vault_path(table))

    # -- staging ---------------------------------------------------------

    def stage_messages(self, messages: DataFrame, tables=None, load_id: str | None = None) -> str:
        """Decode the messages of the table (and heartbeat) topics that no other load has staged; returns the load's id.

        A repeated load with the same id replaces what it staged before.  Such a load is a
        part of a stream and mostly new; of any other, messages that arrived before the first
        new one are not decoded again.
        """
        is_part = load_id is not None
        load_id = load_id or _new_load_id()
        tables = tuple(tables or SOURCE_TABLES)
        topics = [t.topic for t in tables] + ([decode.HEARTBEAT_TOPIC] if len(tables) == len(SOURCE_TABLES) else [])
        scoped = messages.filter(F.col("topic").isin(*topics))
        stored = read_stored(self.spark, self.staging_path)
        others = stored.filter(F.col("load_id") != load_id) if stored is not None else None
        if others is not None and not is_part:
            scoped = _since_first_new(scoped, others)
        classified = _classified_once(scoped)
        new_rows(classified, others, decode.MESSAGE_ID).write.mode("overwrite").partitionBy("table_name").parquet(f"{self.staging_path}/load_id={load_id}")
        return load_id

    def staged(self) -> DataFrame:
        stored = read_stored(self.spark, self.staging_path)
        if stored is not None:
            return stored
        nothing = decode.classify_messages(self.spark.createDataFrame([], MESSAGE_SCHEMA))
        return nothing.select(*STAGED_COLUMNS, F.lit("").alias("load_id"))

    def unfinished(self) -> list[str]:
        """The loads that have staged messages but not reached the vault."""
        finished = read_stored(self.spark, f"{self.root}/staging/loads")
        loads = self.staged().select("load_id").distinct()
        return [row["load_id"] for row in new_rows(loads, finished, ["load_id"]).collect()]

    def finish(self, *load_ids: str) -> None:
        """Record that all vault tables have the rows of these loads."""
        self.spark.createDataFrame([(i,) for i in load_ids], "load_id string").coalesce(1).write.mode("append").parquet(f"{self.root}/staging/loads")

    def quarantine(self, staged: DataFrame, all_new: bool = False) -> None:
        bad = staged.filter(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason", "arrival_ts")
        append_new(self.spark, self.vault_path("quarantine"), bad, decode.MESSAGE_ID, all_new=all_new)

    # -- vault -----------------------------------------------------------

    def load(self, feeds: dict[str, DataFrame], tables: list[str] | None = None, on_table_written=None, all_new: bool = False) -> None:
        """Append new rows to the vault tables from per-source-table feeds: hubs, then links, then satellites.

        With ``all_new`` the feeds hold only messages that were never loaded; their versions
        are then appended to the satellites without a look at the stored ones.  Tables of one
        kind don't depend on each other and are written together, unless ``on_table_written``
        is to be called after each.
        """
        wanted = set(tables or VAULT_TABLES)
        hubs, links, satellites = [], [], []
        for hub in HUBS:
            parts = [feeds[t.name] for t in hub.tables if t.name in feeds]
            if hub.name in wanted and parts:
                hubs.append((hub.name, hub_rows(hub, parts), hub.key))
        for link in LINKS:
            if link.name in wanted and link.table.name in feeds:
                links.append((link.name, link_rows(link, feeds[link.table.name]), link.key))
        for sat in SATELLITES:
            if sat.name in wanted and sat.table.name in feeds:
                satellites.append((sat.name, sat_rows(sat, feeds[sat.table.name]), sat.key))

        def write(table: tuple[str, DataFrame, list[str]]) -> None:
            name, rows, key = table
            append_new(self.spark, self.vault_path(name), rows, key, all_new=all_new and name in SATS_BY_NAME)
            if on_table_written:
                on_table_written(name)

        with ThreadPoolExecutor(WRITES_AT_ONCE) as pool:
            for kind in (hubs, links, satellites):
                if on_table_written:
                    for table in kind:
                        write(table)
                else:
                    list(pool.map(inheritable_thread_target(self.spark)(write), kind))

    def load_dump(self, src: SourceData, tables: list[str] | None = None) -> None:
        """Initial load: each distinct dumped row as a snapshot read at the dump instant."""
        needed = _source_tables_for(tables)
        feeds = {t.name: change_feed(src.dump(t), None, t, src.dump_at, distinct_dump=True) for t in needed}
        self.load(feeds, tables)

    def load_events(self, events: DataFrame, tables: list[str] | None = None, on_table_written=None, all_new: bool = False) -> None:
        """Load valid events (decoded rows with wire columns) into the vault."""
        needed = _source_tables_for(tables)
        feeds = {t.name: change_feed(None, events, t) for t in needed}
        self.load(feeds, tables, on_table_written, all_new)

    def load_messages(self, messages: DataFrame, tables: list[str] | None = None, on_table_written=None, load_id: str | None = None) -> None:
        """Stage, quarantine and load those of the messages that are not loaded yet.

        What an earlier load staged before it failed is loaded too.  ``load_id`` names a
        load that may be repeated, such as a micro-batch.
        """
        is_repeated = load_id is not None and read_stored(self.spark, f"{self.staging_path}/load_id={load_id}") is not None
        load_id = self.stage_messages(messages, load_id=load_id)
        load_ids = self.unfinished()
        if not load_ids:
            return
        all_new = load_ids == [load_id] and not is_repeated
        batch = self.staged().filter(F.col("load_id").isin(load_ids))
        self.quarantine(batch, all_new)
        if on_table_written:
            on_table_written("quarantine")
        self.load_events(batch.filter(F.col("reason").isNull() & F.col("table_name").isNotNull()), tables, on_table_written, all_new)
        if not tables:
            self.finish(*load_ids)

    def row_counts(self, tables: list[str] | None = None) -> DataFrame:
        """One row per vault table with its number of rows (computed by Spark, lazily)."""
        parts = []
        for name in tables or VAULT_TABLES:
            stored = self.read(name)
            if stored is None:
                parts.append(self.spark.range(1).select(F.lit(name).alias("vault_table"), F.lit(0).cast("long").alias("row_count")))
            else:
                parts.append(stored.groupBy().count().select(F.lit(name).alias("vault_table"), F.col("count").alias("row_count")))
        return reduce(DataFrame.unionByName, parts)


def _new_load_id() -> str:
    return f"load-{uuid.uuid4().hex[:12]}"


def _classified_once(messages: DataFrame) -> DataFrame:
    """Every distinct message, decoded.

    Few messages are repeated, so only those are brought together; all others are decoded
    and written where they were read, without a shuffle or a sort.  The repeated ones are
    found by a hash of their ids.  Other messages with an equal hash do no harm, because
    the ids themselves are compared in the end.
    """
    scratch_root(messages.sparkSession)
    usual = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    id_hash = F.xxhash64(*decode.MESSAGE_ID)
    hashes = messages.select(id_hash.alias("_hash")).repartition(max(usual, math.ceil(messages.count() / IDS_PER_TASK)), "_hash")
    repeated = hashes.groupBy("_hash").count().filter("count > 1").checkpoint(eager=True)
    found = repeated.agg(F.count(F.lit(1)).alias("hashes"), F.coalesce(F.sum("count"), F.lit(0)).alias("rows")).first()
    classified = lambda some: decode.classify_messages(some).select(*STAGED_COLUMNS)
    if not found["hashes"]:
        return classified(messages)

    def distinct(some: DataFrame, rows: int) -> DataFrame:
        tasks = math.ceil(rows / MESSAGES_PER_TASK)
        return decode.distinct_messages(classified(some), tasks if tasks > usual else None)

    if found["hashes"] > REPEATS_TO_SEND:
        return distinct(messages, messages.count())
    sent, is_repeated = F.broadcast(repeated.select("_hash")), id_hash == F.col("_hash")
    return classified(messages.join(sent, is_repeated, "left_anti")).unionByName(distinct(messages.join(sent, is_repeated, "left_semi"), found["rows"]))


def _since_first_new(messages: DataFrame, staged: DataFrame) -> DataFrame:
    """The messages from the arrival of the first one on that is not staged, found by their ids alone."""
    ids = messages.select(*decode.MESSAGE_ID, "timestamp")
    first = new_rows(ids, staged, decode.MESSAGE_ID).agg(F.min("timestamp").alias("first"))
    micros = first.select(F.unix_micros("first")).first()[0]
    is_since = F.col("timestamp") >= F.timestamp_micros(F.lit(micros)) if micros is not None else F.lit(False)
    return messages.filter(F.col("timestamp").isNull() | is_since)


def _source_tables_for(tables: list[str] | None):
    if not tables:
        return list(SOURCE_TABLES)
    names: set[str] = set()
    for name in tables:
        if name in HUBS_BY_NAME:
            names.update(t.name for t in HUBS_BY_NAME[name].tables)
        elif name in LINKS_BY_NAME:
            names.add(LINKS_BY_NAME[name].table.name)
        elif name in SATS_BY_NAME:
            names.add(SATS_BY_NAME[name].table.name)
    return [TABLES_BY_NAME[n] for n in sorted(names)]


def open_warehouse(spark: SparkSession, warehouse: str | None = None) -> Warehouse:
    return Warehouse(spark, warehouse or new_run_dir(spark, "warehouse"))


def load_vault(spark: SparkSession, folder: str, tables: list[str] | None = None, warehouse: str | None = None) -> Warehouse:
    """Full batch load of a data folder: the dump and every change message, in one pass per table.

    Loading dump and events together gives the same tables as loading the
    dump first and the events after it, because every key takes its earliest
    load date and every version is keyed by its message; it writes each table
    once instead of twice.
    """
    src = SourceData(spark, folder)
    wh = open_warehouse(spark, warehouse)
    needed = _source_tables_for(tables)
    load_id = wh.stage_messages(src.messages(), needed)
    staged = wh.staged()
    if not tables:
        wh.quarantine(staged)
    events = staged.filter(F.col("reason").isNull() & F.col("table_name").isNotNull())
    feeds = {t.name: change_feed(src.dump(t), events, t, src.dump_at, distinct_dump=True) for t in needed}
    wh.load(feeds, tables)
    if not tables:
        wh.finish(load_id)
    return wh


def vault_load_batch(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Whole load (dump, then all messages, bad ones quarantined) and the row count of every vault table."""
    return load_vault(spark, folder, warehouse=warehouse).row_counts()


def vault_initial_load_from_dumps(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Initial load from the source dump alone, each row a snapshot read at capture start; row counts."""
    wh = open_warehouse(spark, warehouse)
    wh.load_dump(SourceData(spark, folder))
    return wh.row_counts()


def _vault_table_job(name: str):
    def job(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
        wh = load_vault(spark, folder, [name], warehouse)
        return wh.read(name)

    job.__name__ = name
    job.__qualname__ = name
    kind = "Hub" if name.startswith("hub_") else "Link" if name.startswith("link_") else "Satellite"
    job.__doc__ = f"{kind} table ``{name}`` after loading the dump and every change message."
    return job


hub_categories = _vault_table_job("hub_categories")
hub_manufacturers = _vault_table_job("hub_manufacturers")
hub_products = _vault_table_job("hub_products")
hub_stores = _vault_table_job("hub_stores")
hub_customers = _vault_table_job("hub_customers")
hub_purchases = _vault_table_job("hub_purchases")
hub_deliveries = _vault_table_job("hub_deliveries")
link_product_category = _vault_table_job("link_product_category")
link_product_manufacture = _vault_table_job("link_product_manufacture")
link_product_delivery = _vault_table_job("link_product_delivery")
link_purchase_store = _vault_table_job("link_purchase_store")
link_purchase_customer = _vault_table_job("link_purchase_customer")
link_purchase_product = _vault_table_job("link_purchase_product")
sat_category = _vault_table_job("sat_category")
sat_manufacture = _vault_table_job("sat_manufacture")
sat_product = _vault_table_job("sat_product")
sat_product_price = _vault_table_job("sat_product_price")
sat_store = _vault_table_job("sat_store")
sat_customer = _vault_table_job("sat_customer")
sat_delivery = _vault_table_job("sat_delivery")
sat_purchase = _vault_table_job("sat_purchase")
sat_purchase_item = _vault_table_job("sat_purchase_item")


def integrity_violations(wh: Warehouse) -> DataFrame:
    """Duplicate keys in every vault table, and link or satellite hub keys missing from their hub."""
    parts = []
    for hub in HUBS:
        t = wh.read(hub.name)
        parts.append(_duplicates(t, hub.name, [hub.pk_col]))
    for link in LINKS:
        t = wh.read(link.name)
        parts.append(_duplicates(t, link.name, [link.pk_col]))
        for pk_col, hub_name in zip(link.pks, _hubs_of(link)):
            parts.append(_missing(t, link.name, pk_col, wh.read(hub_name), HUBS_BY_NAME[hub_name].pk_col))
    for sat in SATELLITES:
        t = wh.read(sat.name)
        pk_col = sat.head[0][0]
        parts.append(_duplicates(t, sat.name, sat.key))
        if sat.name == "sat_purchase_item":
            parent, parent_pk = wh.read("link_purchase_product"), "link_product_purchase_pk"
        else:
            hub_name = next(h.name for h in HUBS if h.pk_col == pk_col)
            parent, parent_pk = wh.read(hub_name), pk_col
        parts.append(_missing(t, sat.name, pk_col, parent, parent_pk))
    return reduce(DataFrame.unionByName, parts)


def _hubs_of(link) -> list[str]:
    return [next(h.name for h in HUBS if h.pk_col == pk) for pk in link.pks]


def _hash_bytes(pk_col: str) -> Column:
    """A hash key as bytes, which take half the space of its hexadecimal text in a shuffle."""
    return F.unhex(pk_col)


def _hash_text(key: str) -> Column:
    return F.lower(F.hex(key))


def _duplicates(t: DataFrame, name: str, key: list[str]) -> DataFrame:
    hashes = [k for k in key if k.endswith("_pk")]
    counts = t.select(*[_hash_bytes(k).alias(k) if k in hashes else k for k in key]).groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
    text = F.concat_ws("|", *[F.coalesce(_hash_text(k) if k in hashes else F.col(k).cast("string"), F.lit("")) for k in key])
    return (
        counts.filter(F.col("rows") > 1)
        .select(F.lit(name).alias("vault_table"), F.lit("duplicate_key").alias("check"), text.alias("key_value"), "rows")
    )


def _missing(t: DataFrame, name: str, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Keys without a parent row; rows are counted per key first, so that no row with a frequent key is shuffled."""
    keys = parent.select(_hash_bytes(parent_col).alias("key"))
    return (
        t.groupBy(_hash_bytes(col).alias("key"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .join(keys, "key", "left_anti")
        .select(F.lit(name).alias("vault_table"), F.lit("missing_hub").alias("check"), _hash_text("key").alias("key_value"), "rows")
    )


def vault_integrity_violations(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Load the vault, then list duplicate keys and keys without a hub row."""
    return integrity_violations(load_vault(spark, folder, warehouse=warehouse))
