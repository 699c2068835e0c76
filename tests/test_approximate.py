"""Approximate sketches stay within their error bounds of the exact answers."""

import math
import os

from stocksense.plans import reports
from tests.oracle import duck


def test_distinct_articles_within_bounds(spark, data_root):
    data = os.path.join(data_root, "sf0.1")
    exact = dict(duck(data).execute(
        "SELECT werks, count(DISTINCT matnr) FROM stock_movements WHERE cod_mov = '600' GROUP BY werks").fetchall())
    got = {r.werks: r.approx_articles for r in reports.approx_articles_sold(spark, data).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[w] - exact[w]) / exact[w] for w in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_sale_quantiles_within_rank_bounds(spark, data_root):
    data = os.path.join(data_root, "sf0.1")
    con = duck(data)
    amounts = {}
    for werks, amount in con.execute(
            "SELECT werks, amount FROM stock_movements WHERE cod_mov = '600' AND amount IS NOT NULL").fetchall():
        amounts.setdefault(werks, []).append(amount)
    for r in reports.approx_sale_quantiles(spark, data).collect():
        values = sorted(amounts[r.werks])
        n = len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            # Some rank holding the returned value lies within 1% of n of the exact rank.
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n), (r.werks, q)
