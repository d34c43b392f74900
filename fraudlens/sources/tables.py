"""Reading the lake tables.

Each table is one Parquet dataset ``<root>/<name>.parquet``. Reads are lazy, so
Catalyst prunes columns and pushes filters into the scan of whatever the job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.session import prepare

TABLES = (
    "payment_requests", "txn_labels", "raw_transactions", "raw_decisions", "raw_cases",
    "capture_messages", "card_profiles", "merchant_profiles", "alert_queue", "fraud_cube",
    "fx_rates", "issuer_bins",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; ``fx_rates`` comes back free of copies (its rows may repeat)."""
    prepare(spark)
    df = spark.read.parquet(table_path(root, name))
    if name == "fx_rates":
        df = df.dropDuplicates(["fx_date", "currency_code"])
    return df


class Lake:
    """Lazy access to the tables under one root folder: ``Lake(spark, root).raw_cases``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = prepare(spark)
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)


def lookup(df: DataFrame) -> DataFrame:
    """Mark a bounded lookup table for broadcast.

    Only for tables whose size is fixed by their key domain, never by traffic:
    FX rates (one row per currency and day) and issuer BINs (at most 10^6
    six-digit prefixes).
    """
    return F.broadcast(df)
