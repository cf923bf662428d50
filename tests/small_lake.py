"""Generate small edge-case tables: nulls, duplicates, late and very old timestamps, key skew and malformed messages.

All symbols, prices and corrupted bytes here are synthetic test data.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from freshet.lake import BUILT_IN_PROJECT
from tests.support import timestamp_at

HOURS = range(-12, 24)
SYMBOLS = [
    "HOTUSDT",
    "hotusdt",
    " HOTUSDT",
    "ÅUSDT",
    "",
    *[f"S{i}USDT" for i in range(25)],
]
WATERMARK_SNAPSHOT_ID = 130


def write_small_lake(output_dir: Path) -> str:
    """Write all tables of the built-in project as Parquet. Tables with no generated data are written empty."""
    rng = random.Random(7)
    rows_by_table = {
        "ticker": _generate_ticks(rng),
        "ticker_messages": _generate_messages(rng),
        "sale_payments": _generate_payments(rng),
        "sales_transactions": [
            {
                "transaction_id": i % 300,
                "op": "upsert" if i < 300 else "delete",
                "snapshot_id": i // 2,
            }
            for i in range(305)
        ],
        "snapshot_log": [
            {
                "snapshot_id": _snapshot_id_for_hour(hour),
                "table_name": "ticker",
                "committed_at": timestamp_at(3600 * hour + 3500),
            }
            for hour in HOURS[1:]
        ],
        "model_runs": [
            {
                "model_name": "ticker_bars",
                "source_table": "ticker",
                "source_snapshot_id": WATERMARK_SNAPSHOT_ID,
            },
            {
                "model_name": "paid_sales",
                "source_table": "sale_payments",
                "source_snapshot_id": WATERMARK_SNAPSHOT_ID,
            },
            {
                "model_name": "paid_sales",
                "source_table": "sales_transactions",
                "source_snapshot_id": 147,
            },
        ],
    }
    for name, table in BUILT_IN_PROJECT.tables.items():
        schema = to_arrow_schema(StructType.fromDDL(table.columns))
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _snapshot_id_for_hour(hour: int) -> int:
    return 112 + hour


def _inject_nulls(rng: random.Random, row: dict) -> dict:
    return {name: None if rng.random() < 0.02 else value for name, value in row.items()}


def _generate_ticks(rng: random.Random) -> list[dict]:
    """Generate ticks whose daily price change drifts hourly. The first symbol is a hot key with over a third of the rows."""
    price_changes, ticks = dict.fromkeys(SYMBOLS, 0.0), []
    for hour in HOURS:
        price_changes = {
            symbol: 0.9 * change + rng.gauss(0, 2)
            for symbol, change in price_changes.items()
        }
        for symbol in SYMBOLS + SYMBOLS[:1] * 25:
            tick = {
                "symbol": symbol,
                "event_time": timestamp_at(3600 * hour + rng.randrange(3600)),
                "last_price": rng.choice([0.0, 1.0, 1e9, rng.random()]),
                "price_change_pct": price_changes[symbol],
                "quote_volume_24h": 5e7,
            }
            ticks.append(
                {**_inject_nulls(rng, tick), "snapshot_id": _snapshot_id_for_hour(hour)}
            )
    near_epoch_time = datetime(1970, 1, 21, tzinfo=UTC)
    ticks += [
        {
            "symbol": f"RARE{i}",
            "event_time": near_epoch_time,
            "snapshot_id": WATERMARK_SNAPSHOT_ID + 1,
        }
        for i in range(400)
    ]
    ticks += [
        {**tick, "snapshot_id": WATERMARK_SNAPSHOT_ID + 2}
        for tick in rng.sample(ticks, 50)
    ] + [{"snapshot_id": 999}]
    return [{**tick, "tick_id": tick_id} for tick_id, tick in enumerate(ticks)]


def _generate_messages(rng: random.Random) -> list[dict]:
    messages = []
    for i in range(1500):
        symbol = rng.choice([SYMBOLS[0], rng.choice(SYMBOLS), f"RARE{i}"])
        payload = _inject_nulls(
            rng,
            {
                "symbol": symbol,
                "last_price": rng.random(),
                "event_time_ms": rng.randrange(5) * 10**9,
            },
        )
        messages.append(
            {
                "msg_partition": rng.choice([0, 0, 1, 7]),
                "msg_offset": 3 * i,
                "msg_key": rng.choice([symbol.encode()] * 8 + [None, b"\xff\xfe"]),
                "msg_value": rng.choice(
                    [json.dumps(payload).encode()] * 20
                    + [None, b"", b'{"symbol": "CUT']
                ),
                "sent_at": timestamp_at(i + rng.randrange(-100, 100)),
            }
        )
    return messages


def _generate_payments(rng: random.Random) -> list[dict]:
    payments = []
    for payment_id in range(800):
        payment = {
            "transaction_id": rng.randrange(350),
            "paid_at": timestamp_at(86_400 * rng.randrange(-70, 5)),
        }
        payments.append(
            {
                **_inject_nulls(rng, payment),
                "payment_id": payment_id,
                "snapshot_id": rng.choice([1, WATERMARK_SNAPSHOT_ID + 1]),
            }
        )
    return payments + payments[:20]
