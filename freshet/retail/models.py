"""Retail models defined in Python. The SQL models are in ``freshet/project``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    date_format,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from freshet.functions.clock import utc_date
from freshet.functions.money import to_exact_decimal, sum_cents, round_to_cents
from freshet.operators.keys import all_present, union_all
from freshet.operators.ranking import exact_median, top_k_per_group
from freshet.plans.models import (
    Grouped,
    Recomputed,
    RowWise,
    StarJoin,
    Summarized,
    Totals,
)
from freshet.retail.sales import (
    SALE_COLUMNS,
    SALES,
    item_dimension,
    store_dimension,
    with_gross_margin,
    with_month,
)

# Models that rescan entire groups of sales read from this one, so the change log is resolved only once.
CURRENT_SALES = RowWise(
    name="current_sales",
    source=SALES,
    key=["transaction_id"],
    query=lambda sales: sales.select(*SALE_COLUMNS),
    bucketed=True,
)

CATALOGUED_SALES = StarJoin(
    name="catalogued_sales",
    fact=SALES,
    key=["transaction_id"],
    fact_columns=SALE_COLUMNS,
    dimensions=[
        store_dimension("city", "region", join="left"),
        item_dimension("category", "cost"),
    ],
)

ITEM_MARGINS = StarJoin(
    name="item_margins",
    fact=SALES,
    key=["transaction_id"],
    fact_columns=["transaction_id", "trans_date", "sale_price", "item_id"],
    dimensions=[item_dimension("category", "vendor", "cost")],
    query=lambda sales: with_gross_margin(sales).drop("item_id"),
)


def _aggregate_store_months(sales: DataFrame) -> DataFrame:
    return sales.groupBy("store_id", "trans_month").agg(
        count("*").alias("sale_count"),
        count_distinct("item_id").alias("distinct_items"),
        sum_cents("sale_price").alias("revenue"),
        F.max("sale_price").alias("max_price"),
    )


STORE_MONTHS = Grouped(
    name="store_months",
    source=CURRENT_SALES.name,
    key=["store_id", "trans_month"],
    group_by=["store_id", "trans_month"],
    prepare=with_month,
    query=_aggregate_store_months,
)


def _compute_sales_metrics(sales: DataFrame) -> DataFrame:
    """Compute overall sales metrics, deriving all but ``distinct_items`` from the sale count per price."""
    price_counts = sales.groupBy("sale_price").agg(count("*").alias("sales"))
    return price_counts.agg(
        coalesce(F.sum("sales"), lit(0)).alias("sale_count"),
        sales.agg(count_distinct("item_id")).scalar().alias("distinct_items"),
        sum_cents("sale_price", times="sales").alias("revenue"),
        F.min("sale_price").alias("min_price"),
        F.max("sale_price").alias("max_price"),
        exact_median(price_counts, "sale_price", times="sales")
        .scalar()
        .alias("median_price"),
    )


SALES_FIGURES = Recomputed(
    name="sales_figures", reads=[SALES], query=_compute_sales_metrics
)


def _aggregate_category_totals(sales: DataFrame) -> DataFrame:
    price = to_exact_decimal("sale_price")
    return sales.groupBy("region", "category").agg(
        count("*").alias("sale_count"),
        coalesce(F.sum(price), lit(0)).alias("revenue"),
        coalesce(F.sum(price - to_exact_decimal("cost")), lit(0)).alias("margin"),
    )


def _rank_top_categories(totals: DataFrame) -> DataFrame:
    rounded_totals = totals.withColumns(
        {name: round_to_cents(name) for name in ("revenue", "margin")}
    )
    top_categories = top_k_per_group(
        rounded_totals, ["region"], ["revenue DESC", "category"], 3
    )
    return top_categories.select(
        "region", "rank_no", "category", "sale_count", "revenue", "margin"
    )


BEST_CATEGORIES_CHAIN = (
    StarJoin(
        name="regional_sales",
        fact=SALES,
        key=["transaction_id"],
        fact_columns=["transaction_id", "sale_price", "item_id", "store_id"],
        dimensions=[store_dimension("region"), item_dimension("category", "cost")],
    ),
    Totals(
        name="category_totals",
        source="regional_sales",
        key=["region", "category"],
        count="sale_count",
        query=_aggregate_category_totals,
    ),
    Grouped(
        name="best_categories",
        source="category_totals",
        key=["region", "rank_no"],
        group_by=["region"],
        query=_rank_top_categories,
    ),
)

# A HyperLogLog sketch with 2**15 registers uses at most 32 kB and has a relative error of about 0.6%.
_SKETCH_BITS = 15


def _build_payment_sketches(payments: DataFrame) -> DataFrame:
    return (
        payments.filter(all_present("transaction_id", "paid_at"))
        .groupBy(date_format(utc_date("paid_at"), "yyyy-MM").alias("paid_month"))
        .agg(
            count("*").alias("payment_rows"),
            hll_sketch_agg("transaction_id", _SKETCH_BITS).alias("sketch"),
        )
    )


def _merge_payment_sketches(partials: DataFrame) -> DataFrame:
    return partials.groupBy("paid_month").agg(
        F.sum("payment_rows").alias("payment_rows"),
        hll_union_agg("sketch").alias("sketch"),
    )


PAID_SALES_SKETCHES = Summarized(
    name="paid_sales_sketches",
    source="sale_payments",
    key=["paid_month"],
    query=_build_payment_sketches,
    fold=_merge_payment_sketches,
)


def estimate_paid_sales(sketches: DataFrame) -> DataFrame:
    """Count payments and estimate distinct paid sales from ``PAID_SALES_SKETCHES``, monthly and for ``all`` months."""
    overall = sketches.agg(
        lit("all").alias("paid_month"),
        coalesce(F.sum("payment_rows"), lit(0)).alias("payment_rows"),
        hll_union_agg("sketch").alias("sketch"),
    )
    return union_all([sketches, overall]).select(
        "paid_month",
        "payment_rows",
        hll_sketch_estimate("sketch").alias("approx_transactions"),
    )
