"""Parsing rules against an independent Python implementation on random texts."""

from __future__ import annotations

import math
import random
import re

from strata.functions.parsing import parse_double, parse_truncated_int

ALPHABET = "0123456789" * 3 + "+-.. eE \taN$,x"
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def truncated_int(text):
    """Sign, digits, optional fraction; truncate toward zero; INT range."""
    if text is None:
        return None
    m = re.fullmatch(r"\s*([+-]?)(\d*)(?:\.(\d*))?\s*", text)
    if not m or not (m.group(2) or m.group(3)):
        return None
    value = int(m.group(2) or "0")
    value = -value if m.group(1) == "-" else value
    return value if INT_MIN <= value <= INT_MAX else None


def double(text):
    """Decimal or exponent text, or NaN, with outer white space."""
    if text is None:
        return None
    s = text.strip(" \t\n\r\f\v")
    if s == "NaN":
        return float("nan")
    if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", s):
        return float(s)
    return None


def random_texts(n: int, seed: int = 11) -> list[str]:
    rng = random.Random(seed)
    texts = [None, "", " ", "NaN", " NaN ", "1e400", "-0", "+.5", "2147483647", "2147483648", "-2147483648"]
    while len(texts) < n:
        texts.append("".join(rng.choice(ALPHABET) for _ in range(rng.randint(1, 8))))
    return texts


def same(a, b) -> bool:
    if a is None or b is None:
        return a is b
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


def test_integer_and_double_rules_match_python(spark):
    texts = random_texts(3000)
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    rows = df.select("v", parse_truncated_int("v").alias("i"), parse_double("v").alias("d")).collect()
    for r in rows:
        assert same(r.i, truncated_int(r.v)), (r.v, r.i)
        assert same(r.d, double(r.v)), (r.v, r.d)


def iso_time(text):
    """``yyyy-MM-dd HH:mm:ss`` with outer white space; impossible dates give None."""
    import datetime as dt

    if text is None:
        return None
    m = re.fullmatch(r"\s*(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\s*", text)
    if not m:
        return None
    try:
        return dt.datetime.strptime(m.group(1), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def test_time_rule_matches_python(spark):
    from strata.functions.parsing import parse_timestamp

    rng = random.Random(5)
    texts = []
    for _ in range(2000):
        # years Python's datetime can hold; month 0 or 13, day 0 or 32 and hour 24+ are impossible
        y, mo, d = rng.choice([1999, 2024, 2088, 9999]), rng.randint(0, 13), rng.randint(0, 32)
        h, mi, s = rng.randint(0, 25), rng.randint(0, 61), rng.randint(0, 61)
        text = f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}"
        texts.append(rng.choice(["", " ", "\t"]) + text + rng.choice(["", " ", "x"]))
    texts += ["0000-00-00 00:00:00", "2024-02-30 10:00:00", "2024-02-29 10:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    for r in df.select("v", parse_timestamp("v").alias("t")).collect():
        assert r.t == iso_time(r.v), (r.v, r.t)


def us_time(text):
    """``M/d/yyyy h:mm:ss a`` (AM or PM in any case) with outer white space; impossible dates None."""
    import datetime as dt

    if text is None:
        return None
    m = re.fullmatch(r"\s*(\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2} [AaPp][Mm])\s*", text)
    if not m:
        return None
    try:
        return dt.datetime.strptime(m.group(1).upper(), "%m/%d/%Y %I:%M:%S %p")
    except ValueError:
        return None


def test_us_time_rule_matches_python(spark):
    from strata.functions.parsing import parse_us_timestamp

    rng = random.Random(9)
    texts = []
    for _ in range(2000):
        mo, d, h = rng.randint(0, 13), rng.randint(0, 32), rng.randint(0, 13)
        mi, s = rng.randint(0, 59), rng.randint(0, 59)
        month = f"{mo:02d}" if rng.random() < 0.5 else str(mo)
        day = f"{d:02d}" if rng.random() < 0.5 else str(d)
        hour = f"{h:02d}" if rng.random() < 0.5 else str(h)
        texts.append(f"{month}/{day}/{rng.choice([2024, 2088])} {hour}:{mi:02d}:{s:02d} {rng.choice(['AM', 'PM', 'am', 'pm', 'Pm'])}")
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    for r in df.select("v", parse_us_timestamp("v").alias("t")).collect():
        assert r.t == us_time(r.v), (r.v, r.t)
