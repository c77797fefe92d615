"""Abandoned carts from two streams equal a plain search, whatever the batches, lateness or restarts."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from shopsignal import schemas
from shopsignal.streaming import carts

START = dt.datetime(2026, 3, 1)


def made_up_activity(seed: int) -> tuple[list[tuple], list[tuple]]:
    """Cart events and purchases of a few made-up shoppers over 90 days, copies included."""
    rng = random.Random(seed)

    def day() -> dt.datetime:
        return START + dt.timedelta(days=rng.randrange(92))

    kinds = ["add_to_cart"] * 4 + ["view"]
    events = [(f"C{rng.randrange(6)}", f"P{rng.randrange(3)}", rng.choice(kinds), day(), None) for _ in range(300)]
    bought = [(f"T{at}", f"C{rng.randrange(6)}", day(), f"P{rng.randrange(3)}", None, None, rng.choice([1, 2, 0, -1]), None, None, None, None, None) for at in range(200)]
    return events + events[::7], bought + bought[::9]


def land(spark, rows, schema, folder, date, days_late: int, batches: int, seed: int) -> list:
    """Split rows by arrival, up to ``days_late`` days after their date; each part is a function that lands it."""
    rng = random.Random(seed)
    arrivals = sorted(((row[date] + dt.timedelta(days=rng.randint(0, days_late)), at) for at, row in enumerate(rows)), key=lambda x: x[0])
    size = -(-len(arrivals) // batches)
    parts = [[rows[at] for _, at in arrivals[start : start + size]] for start in range(0, len(arrivals), size)]
    return [lambda part=part: spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(folder) for part in parts]


@pytest.mark.parametrize("days_late,batches", [(0, 2), (7, 4)])
def test_each_unbought_cart_comes_out_once(spark, tmp_path, days_late, batches):
    events, bought = made_up_activity(batches)
    folders = [str(tmp_path / name) for name in ("events", "purchases", "sink", "checkpoint")]
    landing = zip(
        land(spark, events, schemas.PRODUCT_INTERACTIONS, folders[0], 3, days_late, batches, 1),
        land(spark, bought, schemas.PURCHASES, folders[1], 2, days_late, batches, 2),
        strict=True,
    )
    for parts in landing:  # the stream stops after each part and starts again
        for part in parts:
            part()
        carts.start_cart_abandonment(spark, *folders)
    carts.end_feeds(spark, *folders[:2])
    carts.start_cart_abandonment(spark, *folders)
    found = [tuple(row) for row in spark.read.schema(carts.CARTS).parquet(folders[2]).collect()]

    day, last = dt.timedelta(days=1), dt.datetime(2026, 6, 1)
    expected = {
        (c, p, date)
        for c, p, kind, date, _ in events
        if kind == "add_to_cart" and date + day <= last and not any(b[1] == c and b[3] == p and b[6] > 0 and date <= b[2] <= date + day for b in bought)
    }
    assert len(found) == len(set(found))
    assert set(found) == expected and len(expected) > 20
