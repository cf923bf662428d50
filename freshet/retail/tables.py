"""Catalog tables for the current state of the retail star schema, with sales partitioned by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from freshet.functions.money import sum_cents
from freshet.operators.keys import union_all
from freshet.operators.layers import Layers
from freshet.parallel import run_in_parallel
from freshet.retail.sales import SALES, with_month
from freshet.sources.catalog import CatalogTable

_SALE_SCHEMA = "transaction_id bigint, sale_price double, item_id bigint, trans_date date, store_id bigint, trans_month date"
_DIMENSION_SCHEMAS = {
    "stores": "id bigint, manager string, city string, state string, zip string, region string",
    "item_catalog": "id bigint, cost double, vendor string, category string",
}


class RetailTables:
    """The sales, store and item tables in ``namespace``, stored under ``location`` and created if missing."""

    def __init__(self, spark: SparkSession, namespace: str, location: str) -> None:
        def create_table(name: str, schema: str, *partition_by: str) -> CatalogTable:
            return CatalogTable(
                spark, f"{namespace}.{name}", f"{location}/{name}", schema, partition_by
            ).create()

        self.sales = create_table(SALES, _SALE_SCHEMA, "trans_month")
        self.dimensions = {
            name: create_table(name, schema)
            for name, schema in _DIMENSION_SCHEMAS.items()
        }

    def load_sales(self, sales: DataFrame) -> None:
        """Overwrite the sales table with ``sales``."""
        self.sales.overwrite(with_month(sales))

    def load(self, sales: DataFrame, stores: DataFrame, items: DataFrame) -> None:
        """Overwrite all three tables with the given DataFrames. The load is idempotent."""
        loads = zip(
            [self.sales, *self.dimensions.values()], [with_month(sales), stores, items]
        )
        run_in_parallel(
            self.sales.spark, lambda load: CatalogTable.overwrite(*load), loads
        )

    def refresh_sales(self, changes: Layers) -> dict[str, str]:
        """Rewrite the old and new month partitions of changed sales, and return each partition's status."""
        return self.sales.apply(
            changes.map(with_month, keeps_keys=True), ["transaction_id"]
        )

    def monthly_sales(self) -> DataFrame:
        """Return the row count and revenue for each month in the sales table."""
        return (
            self.sales.read()
            .groupBy("trans_month")
            .agg(
                count("*").alias("row_count"), sum_cents("sale_price").alias("revenue")
            )
        )

    def contents(self) -> DataFrame:
        """Summarize the tables, with one row per sales month and one per dimension."""
        sales_summary = self.monthly_sales().select(lit(SALES).alias("table_name"), "*")
        dimension_counts = union_all(
            table.read().agg(
                lit(name).alias("table_name"), count("*").alias("row_count")
            )
            for name, table in self.dimensions.items()
        )
        return union_all([sales_summary, dimension_counts], fill_missing=True)
