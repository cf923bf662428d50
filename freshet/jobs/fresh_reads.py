"""Jobs that read a model by merging its materialized result with subsequent source changes.

Each job first materializes the model as of the watermarks in the ``model_runs`` table. A ``layer`` column
distinguishes rows read from the materialized result (``cold``) from recomputed rows (``hot``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from freshet.lake import Lake
from freshet.market import models as market
from freshet.market.movers import (
    MOVER_COLUMNS,
    compare_rankings,
    with_mover_metrics,
    rank_movers,
)
from freshet.market.ticks import MESSAGE_ORDER, TICK_KEY, keyed_ticks
from freshet.operators.diff import build_change_feed
from freshet.operators.keys import (
    all_present,
    flag_keys,
    latest_per_key,
    union_all,
    union_by_priority,
)
from freshet.operators.layers import Layers
from freshet.operators.ranking import top_k
from freshet.operators.sizing import find_existing_keys
from freshet.plans.models import Model
from freshet.retail import models as retail
from freshet.retail.sales import SALES

VENDOR_MARGINS_SQL = """
    SELECT vendor, trunc(trans_date, 'month') AS trans_month,
           count(*) AS sale_count,
           count(DISTINCT store_id) AS store_count,
           count_if(gross_margin < 0) AS loss_count,
           double(round(sum(cast(sale_price AS decimal(28, 6))), 2)) AS revenue,
           double(round(sum(cast(gross_margin AS decimal(28, 6))), 2)) AS margin
    FROM sales_view
    GROUP BY ALL
"""


def top_movers_fresh_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the current movers from the materialized latest ticks and the new ticks."""
    return with_mover_metrics(rank_movers(merge_latest(spark, data_dir))).select(
        "rank_no", *MOVER_COLUMNS, "layer"
    )


def merge_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest tick, with ``layer`` indicating its origin."""
    return _materialize_and_read_fresh(
        Lake(spark, data_dir), "top_movers", market.LATEST_TICKS
    ).labelled()


def movers_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which symbols entered, left, rose or fell between the materialized and fresh mover rankings."""
    lake = Lake(spark, data_dir)
    name = market.LATEST_TICKS.name
    warehouse = lake.warehouse_at(lake.marks("top_movers"), market.LATEST_TICKS)
    return compare_rankings(
        rank_movers(warehouse.read(name)), rank_movers(warehouse.read_fresh(name))
    )


def merge_append_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every mover tick with its derived metrics."""
    return _materialize_and_read_fresh(
        Lake(spark, data_dir), "top_movers", market.MOVER_TICKS
    ).labelled()


def merge_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time top 50 mover ticks from the materialized top 50 and the new ticks."""
    lake = Lake(spark, data_dir)
    model = lake.project.models["top_movers"]
    return top_k(
        _materialize_and_read_fresh(lake, "top_movers", model).labelled(),
        model.order,
        model.k,
    )


def denorm_ticker_fresh_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched ticks, merging new ticks and changes to both dimensions."""
    lake = Lake(spark, data_dir)
    return _materialize_and_read_fresh(
        lake, "denorm_ticker", lake.project.models["denorm_ticker"]
    ).labelled()


def sales_view_fresh_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales model with changes to sales, stores and items merged in, without refreshing it."""
    lake = Lake(spark, data_dir)
    return _materialize_and_read_fresh(
        lake, "sales_view", lake.project.models["sales_view"]
    ).labelled()


def sales_view_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deletes and inserts that sync a replica of the materialized sales model, using only changed rows."""
    lake = Lake(spark, data_dir)
    sales_layers = _materialize_and_read_fresh(
        lake, "sales_view", lake.project.models["sales_view"]
    )
    return build_change_feed(sales_layers.retracted, sales_layers.hot)


def merge_new_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new, corrected and voided sales into a materialized join, with dimensions pinned at their watermarks."""
    dimensions = ("stores", "item_catalog")
    return _materialize_and_read_fresh(
        Lake(spark, data_dir), "sales_view", retail.CATALOGUED_SALES, held=dimensions
    ).labelled()


def merge_new_facts_current_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the hot ticks with the current dimensions and flag those that override a cold tick."""
    lake = Lake(spark, data_dir)
    model = lake.project.models["denorm_ticker"]
    tick_layers = lake.source("ticker").layers(lake.marks(model.name)["ticker"])
    enriched = model.evaluate(tick_layers.hot, *map(lake.current, model.inputs[1:]))
    overridden_keys = find_existing_keys(
        tick_layers.kept, tick_layers.touched(TICK_KEY)
    )
    projected = enriched.select(
        *TICK_KEY, "last_price", "exchange_id", "exchange_name", "sector"
    )
    return flag_keys(projected, overridden_keys, "overrides_cold")


def merge_dim_update_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the materialized ticks whose left-joined exchange changed. No rows are added or dropped."""
    return _materialize_and_read_fresh(
        Lake(spark, data_dir),
        "denorm_ticker",
        market.TICKS_WITH_EXCHANGE,
        held=("ticker",),
    ).labelled()


def merge_dim_update_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the materialized sales whose inner-joined item changed. This can also add or drop rows."""
    return _materialize_and_read_fresh(
        Lake(spark, data_dir), "sales_view", retail.ITEM_MARGINS, held=(SALES,)
    ).labelled()


def merge_group_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly store totals, recomputing only the (store, month) groups in which a sale changed."""
    return _materialize_and_read_fresh(
        Lake(spark, data_dir), "sales_view", retail.CURRENT_SALES, retail.STORE_MONTHS
    ).labelled()


def merge_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new ticks into the materialized daily price bars. A late-arriving tick updates the bar for its day."""
    return _materialize_and_read_fresh(
        Lake(spark, data_dir), "ticker_bars", market.DAILY_BARS
    ).labelled()


def merge_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running intraday metrics per tick, recomputing only the (symbol, day) partitions with new ticks."""
    return _materialize_and_read_fresh(
        Lake(spark, data_dir), "top_movers", market.INTRADAY_FIGURES
    ).labelled()


def merge_scalar_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read global sales aggregates before and after the hot rows arrive. Only the second read recomputes."""
    lake = Lake(spark, data_dir)
    watermarks = lake.marks("sales_view")
    warehouse = lake.warehouse_at(watermarks, retail.SALES_FIGURES)
    name = retail.SALES_FIGURES.name
    layers_by_stage = {
        "before": warehouse.layers(name, watermarks),
        "after": warehouse.layers(name),
    }
    return union_all(
        layers.current.select(
            lit(stage).alias("stage"), "*", lit(layers.changed).alias("recomputed")
        )
        for stage, layers in layers_by_stage.items()
    )


def merge_chain_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 3 categories per region, propagating changes through join, aggregation and ranking in one plan."""
    return _materialize_and_read_fresh(
        Lake(spark, data_dir), "sales_view", *retail.BEST_CATEGORIES_CHAIN
    ).current


def approx_distinct_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct paid sales per month and overall, from materialized sketches and the new payments."""
    return retail.estimate_paid_sales(
        _materialize_and_read_fresh(
            Lake(spark, data_dir), "paid_sales", retail.PAID_SALES_SKETCHES
        ).current
    )


def approx_price_quantiles_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's price quantiles from materialized sketches and the new ticks."""
    return _materialize_and_read_fresh(
        Lake(spark, data_dir), "ticker_bars", market.PRICE_QUANTILES
    ).current


def adhoc_sql_on_fresh_view(
    spark: SparkSession, data_dir: str, query: str = VENDOR_MARGINS_SQL
) -> DataFrame:
    """Run an ad hoc SQL query on the fresh ``sales_view``. The default computes margins per vendor and month."""
    lake = Lake(spark, data_dir)
    return lake.warehouse_at(
        lake.marks("sales_view"), lake.project.models["sales_view"]
    ).sql(query)


def declared_sql_model(
    spark: SparkSession, data_dir: str, name: str = "payment_margins"
) -> DataFrame:
    """Materialize a declared model and its upstream models, then read it fresh using its declared keys and joins.

    The default model joins the payments table to the ``sales_view`` model.
    """
    lake = Lake(spark, data_dir)
    watermarks = lake.marks("sales_view", "paid_sales", "denorm_ticker")
    return lake.warehouse_at(watermarks, *lake.project.with_upstream(name)).read_fresh(
        name
    )


def declared_join_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales per city and category from a join-and-aggregate SQL model, recomputing changed groups."""
    lake = Lake(spark, data_dir)
    name = "city_category_sales"
    return lake.warehouse_at(
        lake.marks("sales_view"), *lake.project.with_upstream(name)
    ).read_fresh(name)


def declared_summary_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time metrics per symbol and exchange from a declared model's materialized summaries and new ticks."""
    lake = Lake(spark, data_dir)
    return _materialize_and_read_fresh(
        lake, "ticker_bars", lake.project.models["venue_figures"]
    ).current


def latest_price_union_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest price across the tick table and the topic messages not yet ingested."""
    lake = Lake(spark, data_dir)
    columns = [*TICK_KEY, "last_price", "price_change_pct", "quote_volume_24h"]
    latest_by_origin = {
        "topic": latest_per_key(
            keyed_ticks(lake.table("ticker_messages")),
            ["symbol"],
            ["event_time", *MESSAGE_ORDER],
        ),
        "table": latest_per_key(
            lake.table("ticker").filter(all_present(*TICK_KEY)),
            ["symbol"],
            ["event_time", "tick_id"],
        ),
    }
    labelled_dfs = [
        df.select(*columns, lit(origin).alias("origin"))
        for origin, df in latest_by_origin.items()
    ]
    return union_by_priority(labelled_dfs, ["symbol"], ["event_time"])


def _materialize_and_read_fresh(
    lake: Lake, watermark_model: str, *models: Model, held: tuple[str, ...] = ()
) -> Layers:
    """Materialize ``models`` at the watermarks of ``watermark_model`` and return a fresh read of the last model.

    Sources in ``held`` stay pinned at their watermarks.
    """
    watermarks = lake.marks(watermark_model)
    return lake.warehouse_at(watermarks, *models).layers(
        models[-1].name, {name: watermarks[name] for name in held}
    )
