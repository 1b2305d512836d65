"""Maintain one current record per customer (SCD Type 1) from extracts containing new and updated customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlake.sources.portfolio import open_portfolio
from dunlake.sources.versioned import KeySelection, StoredTable, VersionedStore
from dunlake.tables import CLIENTES

_MASTER = StoredTable(
    "customer_master", keys=("customer_id",), bucketed_by="customer_id"
)

# Records are compared on these columns in order, and the greatest takes precedence. Nulls sort lowest.
_PRECEDENCE_COLUMNS = ("fecha_registro", "dni", "nombre", "telefono", "direccion")


def upsert_customers(
    spark: SparkSession, store_root: str, delivery_name: str, clientes: DataFrame
) -> bool:
    """Insert new customers and replace superseded records. Returns False if the delivery was already applied.

    The Silver row with the latest registration date is kept in full, so the result is unaffected by
    delivery order or duplicate rows. Only changed records are written.
    """
    store = VersionedStore(spark, store_root)
    if delivery_name in store:
        return False

    record = F.struct(*_PRECEDENCE_COLUMNS)
    updates_df = clientes.groupBy("customer_id").agg(F.max(record).alias("offered"))
    if not store.is_empty:
        existing_df = store.read(_MASTER, KeySelection(clientes.select("customer_id")))
        current_df = existing_df.select("customer_id", record.alias("current"))
        should_upsert = F.col("current").isNull() | (
            F.col("offered") > F.col("current")
        )
        updates_df = updates_df.join(current_df, "customer_id", "left").filter(
            should_upsert
        )
    store.upsert(
        _MASTER, updates_df.select("customer_id", "offered.*").select(*CLIENTES.columns)
    )
    store.commit(delivery_name)
    return True


def update_customer_master(
    spark: SparkSession, source: str, store_root: str, delivery_name: str
) -> DataFrame:
    """Upsert the customers at `source` into the customer master table, and return that table."""
    upsert_customers(
        spark, store_root, delivery_name, open_portfolio(spark, source).clientes
    )
    return read_customer_master(spark, store_root)


def read_customer_master(spark: SparkSession, store_root: str) -> DataFrame:
    """Read the current record for each customer."""
    return VersionedStore(spark, store_root).read(_MASTER)
