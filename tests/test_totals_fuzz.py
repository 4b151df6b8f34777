"""Exact totals against Python decimals: sums of many amounts rounded once, halves away from zero."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from strata.functions.amounts import exact_sum_parts, exact_total, int_total


def expected_total(values, places=1, limit=Decimal("1e9")):
    present = [v for v in values if v is not None]
    if not present or any(v != v or v in (float("inf"), float("-inf")) for v in present):
        return None
    total = sum(Decimal(repr(v)) for v in present).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    return total if abs(total) < limit else None


def test_exact_totals_match_python_decimals(spark):
    rng = random.Random(3)
    rows = []
    for group in range(60):
        for _ in range(rng.randint(1, 40)):
            choice = rng.random()
            if choice < 0.05:
                value = None
            elif choice < 0.06 and group % 7 == 0:
                value = float("nan")
            elif choice < 0.08 and group % 11 == 0:
                value = 6e8
            else:
                value = round(rng.uniform(-50, 250), 2) + rng.choice([0, 0.05, 0.005]) * (group % 2)
                value = round(value, 3)
            rows.append((group, value, rng.choice([None, 1, 2, 3])))
    df = spark.createDataFrame(rows, "g int, x double, p int")
    got = {
        r.g: (r.t, r.p)
        for r in df.groupBy("g")
        .agg(*exact_sum_parts("x", "t"), int_total("p").alias("p"))
        .select("g", exact_total("t"), "p")
        .collect()
    }
    by_group: dict[int, list] = {}
    for g, x, p in rows:
        by_group.setdefault(g, []).append((x, p))
    for g, items in by_group.items():
        want = expected_total([x for x, _ in items])
        passengers = [p for _, p in items if p is not None]
        assert got[g][0] == want, (g, got[g][0], want)
        assert got[g][1] == (sum(passengers) if passengers else None)
