"""Reservations at risk against a plain loop over each pair's reservations."""

import datetime as dt
import os
from zoneinfo import ZoneInfo

import pytest

from stocksense.plans import atp, reports

DAY_N = dt.date(2026, 3, 16)


def test_reservations_at_risk_equal_a_plain_loop(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    stock = {(r.matnr, r.werks): r.amount for r in atp.sellable_stock(spark, data).collect()}
    arrivals = {(r.matnr, r.werks, r.day_offset): r.arrival_amount for r in atp.effective_inbound(spark, data).collect()}
    rows = spark.read.parquet(f"{data}/campaign_reservations.parquet").filter("amount > 0 and order_date is not null").collect()
    expected, reserved = {}, {}
    for r in sorted(rows, key=lambda r: (r.order_date, r.order_id, r.site_id)):
        day, pair = (r.order_date.astimezone(ZoneInfo("Europe/Paris")).date() - DAY_N).days, (r.matnr, r.werks)
        if 0 <= day <= 15:
            reserved[pair] = reserved.get(pair, 0.0) + r.amount
            supply = stock.get(pair, 0.0) + sum(arrivals.get((*pair, k), 0.0) for k in range(day + 1))
            if reserved[pair] - supply > 0.0005:
                expected[*pair, r.order_id, r.site_id] = min(r.amount, reserved[pair] - supply)
    found = {(r.matnr, r.werks, r.order_id, r.site_id): r.missing for r in reports.reservations_at_risk(spark, data).collect()}
    assert found == pytest.approx(expected) and expected
