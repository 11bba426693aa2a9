"""Erase the personal data of customers who were deleted at the source.

Keys, versions and sales stay; only names, gender, phone and the fingerprint of them are
blanked, in the customer satellite and in the staged copies of messages.  Loading the
same messages again brings nothing back, because their versions are still stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.model import CUSTOMERS, TEXT
from vaultflow.plans.stored_vault import version_order
from vaultflow.plans.vault_load import Warehouse, load_vault
from vaultflow.session import new_run_dir

PERSONAL = ["customer_hashdiff", "customer_first_name", "customer_last_name", "customer_gender", "customer_phone"]


def _blanked(rows: DataFrame, erased: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` with ``columns`` null for the erased customers."""
    marked = rows.join(erased.withColumn("_erased", F.lit(True)), "customer_id", "left")
    blank = {c: F.when(F.col("_erased").isNull(), F.col(c)) for c in columns}
    return marked.withColumns(blank).select(*rows.columns)


def _rewrite(wh: Warehouse, rows: DataFrame, path: str, partitions: list[str]) -> None:
    """Replace stored rows by changed ones of the same partitions.

    The new rows are complete in a folder of their own before the old ones are replaced,
    so a failure in between loses nothing.
    """
    copy = new_run_dir(wh.spark, "rewrite")
    rows.write.partitionBy(*partitions).parquet(copy)
    wh.spark.read.schema(rows.schema).parquet(copy).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


def erase_deleted_customers(wh: Warehouse) -> None:
    """Blank the personal data of every customer whose last version is a delete; a restored customer keeps it."""
    versions = wh.read("sat_customer")
    last = versions.filter(F.col("source_seq").isNotNull()).groupBy("customer_id").agg(F.max_by("is_deleted", version_order()).alias("gone"))
    erased = last.filter("gone").select("customer_id").checkpoint(eager=True)
    _rewrite(wh, _blanked(versions, erased, PERSONAL), wh.vault_path("sat_customer"), [])
    texts = [name for name, kind in CUSTOMERS.columns if kind == TEXT]
    staged = wh.staged().filter(F.col("table_name") == CUSTOMERS.name)
    _rewrite(wh, _blanked(staged, erased, texts), wh.staging_path, ["load_id", "table_name"])


def customer_data_erasure(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Load the vault, erase deleted customers, and return the whole customer satellite."""
    wh = load_vault(spark, folder, warehouse=warehouse)
    erase_deleted_customers(wh)
    return wh.read("sat_customer")
