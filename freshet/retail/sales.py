"""Constants, dimensions and transformations shared by the retail jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from freshet.functions.clock import month_start
from freshet.operators.joins import Dimension

SALES = "sales_transactions"
STAR_TABLES = (SALES, "stores", "item_catalog")
SALE_COLUMNS = ("transaction_id", "sale_price", "item_id", "trans_date", "store_id")


def store_dimension(*columns: str, join: str = "inner") -> Dimension:
    """Define the store dimension join that adds ``columns`` to each sale."""
    return Dimension("stores", "store_id", "id", join, columns)


def item_dimension(*columns: str, join: str = "inner") -> Dimension:
    """Define the item dimension join that adds ``columns`` to each sale."""
    return Dimension("item_catalog", "item_id", "id", join, columns)


def with_month(sales: DataFrame) -> DataFrame:
    """Add ``trans_month``, the first day of the sale's month."""
    return sales.withColumn("trans_month", month_start("trans_date"))


def with_gross_margin(sales: DataFrame) -> DataFrame:
    """Add ``gross_margin``, the sale price minus the item cost."""
    return sales.withColumn("gross_margin", col("sale_price") - col("cost"))
