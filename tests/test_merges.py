"""Test that merged reads match a full recompute without reprocessing unchanged data."""

import random
from dataclasses import asdict, replace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, row_number

from freshet import Dimension, Fact
from freshet.market.movers import rank_movers
from freshet.parallel import run_in_parallel
from freshet.plans.limits import UNLIMITED
from freshet.plans.models import (
    FactJoin,
    Grouped,
    Latest,
    Recomputed,
    RowWise,
    StarJoin,
    StarQuery,
    Summarized,
    TopK,
    Totals,
)
from freshet.plans.project import declare_model
from freshet.plans.sql import SqlQuery
from freshet.sources.snapshots import CompactionPolicy
from tests.support import InMemorySources, assert_rows_equal, collect_sorted_rows

SHOP_DIM = Dimension("shops", "shop", "id", "left", ["city"])
PRODUCT_DIM = Dimension("products", "product", "id", "inner", ["cost"])
STAR_JOIN = StarJoin(
    name="star",
    fact="orders",
    key=["id"],
    fact_columns=["id", "shop", "product", "price"],
    dimensions=[SHOP_DIM, PRODUCT_DIM],
)


@pytest.fixture
def sources(spark):
    return InMemorySources(
        spark,
        orders=("id int, shop int, product int, price int", ["id"]),
        shops=("id int, city string", ["id"]),
        products=("id int, cost int", ["id"]),
        events=("event int, id int, time int", []),
    )


@pytest.mark.parametrize("join", ["left", "inner"])
def test_star_join_merges_fact_and_dimension_changes(sources, tmp_path, join):
    model = replace(
        STAR_JOIN,
        dimensions=[replace(SHOP_DIM, join=join)],
        query=lambda rows: rows.select("id", "city"),
    )
    sources.commit("shops", [(1, "steady"), (2, "renamed"), (3, "closing")])
    sources.commit(
        "orders",
        [
            (order_id, shop_id, 0, 0)
            for order_id, shop_id in enumerate([1, 2, 3, 4, 1, 1, None])
        ],
    )
    warehouse = sources.warehouse(tmp_path, model)
    warehouse.refresh("star")
    sources.forget("orders")
    sources.commit("shops", [(2, "new name"), (4, "late"), (8, "new")], deletes=[3])
    sources.commit("orders", [(4, 9, 0, 0), (7, 8, 0, 0), (8, 9, 0, 0)], deletes=[5])
    matched = [
        (0, "steady", "cold"),
        (1, "new name", "hot"),
        (3, "late", "hot"),
        (7, "new", "hot"),
    ]
    unmatched = [
        (2, None, "hot"),
        (4, None, "hot"),
        (6, None, "cold"),
        (8, None, "hot"),
    ]
    assert_rows_equal(
        warehouse.layers("star").labelled(),
        matched + unmatched if join == "left" else matched,
    )
    run = warehouse.refresh("star", limits=UNLIMITED)
    assert (run.rows_added, run.rows_updated, run.rows_excluded) == (
        (2, 4, 1) if join == "left" else (2, 1, 3)
    )


def test_fact_row_is_rebuilt_once_when_fact_and_both_dimensions_change(
    sources, tmp_path
):
    warehouse = sources.warehouse(tmp_path, STAR_JOIN)
    for version in (1, 2):
        sources.commit("shops", [(1, f"city {version}")])
        sources.commit("products", [(1, version)])
        sources.commit("orders", [(1, 1, 1, version)] * 2)
        warehouse.refresh("star", limits=UNLIMITED)
    assert_rows_equal(warehouse.read("star"), [(1, 1, 1, 2, "city 2", 2)])


@pytest.mark.parametrize(
    ("hot_tick", "leaders"),
    [
        (("A", 11, 1.0), "BC"),
        (("A", 11, 4.0), "BC"),
        (("C", 9, 20.0), "AB"),
        (("E", 9, 20.0), "EA"),
        ((None, None, None), "AB"),
    ],
)
def test_fresh_ranking_uses_latest_tick_per_symbol(spark, tmp_path, hot_tick, leaders):
    sources = InMemorySources(
        spark,
        ticks=(
            "symbol string, time int, price_change_pct double, quote_volume_24h double",
            [],
        ),
    )
    sources.commit(
        "ticks", [("A", 10, 9.0, 1e8), ("B", 10, -8.0, 1e8), ("C", 10, 7.0, 1e8)]
    )
    warehouse = sources.warehouse(
        tmp_path, Latest(name="latest", source="ticks", key=["symbol"], order=["time"])
    )
    warehouse.refresh("latest")
    sources.forget("ticks")
    sources.commit("ticks", [(*hot_tick, 1e8)])
    assert_rows_equal(
        rank_movers(warehouse.read_fresh("latest"), k=2).select("rank_no", "symbol"),
        enumerate(leaders, 1),
    )


def test_only_changed_groups_are_recomputed(sources, tmp_path):
    model = Grouped(
        name="shop_totals",
        source="orders",
        group_by=["shop"],
        query=lambda rows: rows.groupBy("shop").count(),
    )
    sources.commit("orders", [(1, 1, 0, 0), (2, 2, 0, 0), (3, 2, 0, 0), (4, 3, 0, 0)])
    warehouse = sources.warehouse(tmp_path, model)
    warehouse.refresh_all()
    sources.commit("orders", [(2, None, 0, 0)], deletes=[4])
    assert_rows_equal(
        warehouse.layers("shop_totals").labelled(),
        [(1, 1, "cold"), (2, 1, "hot"), (None, 1, "hot")],
    )


def city_totals(rows):
    return rows.groupBy("city").agg(
        count("*").alias("orders"), F.sum("price").alias("revenue")
    )


def with_rank(rows):
    return rows.withColumn(
        "place", row_number().over(Window.partitionBy("city").orderBy("price", "id"))
    )


def event_counts(rows):
    return rows.groupBy("id").agg(F.sum("events").alias("events"))


def order_events(orders, events):
    return orders.join(events, "id").select("id", "event", "price")


PROFITABLE_ORDERS_SQL = """
    SELECT o.id, s.id AS shop, 2 * o.price AS price FROM {{ ref('orders') }} o
    LEFT JOIN {{ ref('shops') }} s ON s.id = o.shop JOIN {{ ref('products') }} p ON p.id = o.product
    WHERE o.price > p.cost
"""
CITY_MARGINS = declare_model(
    "city_margins",
    """
    SELECT s.city, o.price % 2 AS parity, count(DISTINCT o.product) AS products, sum(o.price - p.cost) AS margin
    FROM {{ ref('orders') }} o
    LEFT JOIN {{ ref('shops') }} s ON s.id = o.shop JOIN {{ ref('products') }} p ON p.id = o.product
    GROUP BY ALL
    """,
    {
        "kind": "star_aggregate",
        "key": ["city", "parity"],
        "fact": "orders",
        "fact_key": ["id"],
        "derive": {"parity": "price % 2"},
        "dimensions": [asdict(SHOP_DIM), asdict(replace(PRODUCT_DIM, columns=[]))],
    },
)
EVENT_SPANS = declare_model(
    "event_spans",
    "SELECT id, min(time) AS first, max(time) AS last FROM {{ ref('events') }} GROUP BY id",
    {
        "kind": "summary",
        "key": ["id"],
        "fold": {"first": "min", "last": "max"},
        "finish": ["id", "last - first AS t"],
    },
)
EVENTS_PER_ORDER = declare_model(
    "events_per_order",
    "SELECT id, price, count(event) n FROM {{ ref('orders') }} LEFT JOIN {{ ref('events') }} USING (id) GROUP BY ALL",
    {"kind": "grouped", "group_by": ["id"]},
)
MODEL_GROUPS = {
    "declared aggregates": [
        *CITY_MARGINS.helpers,
        CITY_MARGINS,
        EVENT_SPANS,
        EVENTS_PER_ORDER,
    ],
    "chain over a star": [
        STAR_JOIN,
        Totals(
            name="totals",
            source="star",
            key=["city"],
            count="orders",
            query=city_totals,
        ),
        Grouped(
            name="ranked", source="star", key=["id"], group_by=["city"], query=with_rank
        ),
    ],
    "joins written as queries": [
        StarQuery(
            name="profitable",
            fact="orders",
            key=["id"],
            dimensions=[SHOP_DIM, PRODUCT_DIM],
            query=SqlQuery(PROFITABLE_ORDERS_SQL, STAR_JOIN.inputs),
        ),
        FactJoin(
            name="pairs",
            left=Fact("orders", ["id"], ["id"]),
            right=Fact("events", ["event"], ["id"]),
            query=order_events,
        ),
    ],
    "append-only source": [
        RowWise(
            name="recent",
            source="events",
            query=lambda rows: rows.filter("time > 2").withColumn("events", lit(1)),
        ),
        Summarized(
            name="counts",
            source="recent",
            key=["id"],
            query=event_counts,
            fold=event_counts,
        ),
        Latest(
            name="latest",
            source="events",
            key=["id"],
            order=["time", "event"],
            bucketed=True,
        ),
        TopK(
            name="newest",
            source="events",
            key=["event"],
            order=["time DESC", "event"],
            k=3,
        ),
    ],
    "changes that cannot be merged": [
        TopK(
            name="dearest", source="orders", key=["id"], order=["price DESC", "id"], k=4
        ),
        RowWise(
            name="prices",
            source="dearest",
            key=["id"],
            query=lambda rows: rows.select("id", "price"),
        ),
        Recomputed(
            name="total",
            reads=["prices"],
            query=lambda rows: rows.agg(F.sum("price").alias("total")),
        ),
    ],
}


def commit_random_changes(sources, rng):
    def nullable_int(limit):
        return rng.choice([None, *range(limit)])

    table_specs = {
        "orders": (
            12,
            lambda key: (key, nullable_int(4), nullable_int(4), rng.randrange(9)),
        ),
        "shops": (4, lambda key: (key, rng.choice(["north", "south", None]))),
        "products": (4, lambda key: (key, nullable_int(5))),
    }
    for name, (num_keys, make_row) in table_specs.items():
        if rng.random() < 0.75:
            delete_key, *upsert_keys = rng.sample(range(num_keys), num_keys * 3 // 4)
            rows = [make_row(key) for key in upsert_keys]
            sources.commit(name, rows + rows[:1], deletes=[delete_key])
    if rng.random() < 0.75:
        sources.commit(
            "events",
            [
                (10 * sources.snapshot_id + n, nullable_int(12), nullable_int(9))
                for n in range(6)
            ],
        )


@pytest.mark.parametrize("family", MODEL_GROUPS)
def test_results_match_full_recompute_after_random_changes(sources, tmp_path, family):
    """Between commits, refresh either all models or only the first, leaving its downstream models stale."""
    rng = random.Random(family)
    models = [
        replace(model, compaction=CompactionPolicy(max_share=99, max_snapshots=3))
        for model in MODEL_GROUPS[family]
    ]
    warehouse = sources.warehouse(tmp_path, *models)
    commit_random_changes(sources, rng)
    warehouse.refresh_all()

    def check_fresh_read(name):
        expected = collect_sorted_rows(warehouse.recompute(name))
        assert_rows_equal(warehouse.read_fresh(name), expected)
        return name, expected

    for refresh_scope in ("all", "first", "first", "all"):
        commit_random_changes(sources, rng)
        expected = dict(
            run_in_parallel(sources.spark, check_fresh_read, warehouse.models)
        )
        target_warehouse = (
            warehouse
            if refresh_scope == "all"
            else sources.warehouse(tmp_path, models[0])
        )
        for run in target_warehouse.refresh_all(limits=UNLIMITED):
            assert_rows_equal(warehouse.read(run.model_name), expected[run.model_name])
            assert run.result_rows == len(expected[run.model_name])
