"""Measure parsing against a plain Python reading of the same rules, on generated text."""

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from salesweek.functions.measures import amount, amount_is_bad, units, units_is_bad

NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
WS = " \t\n\r\f\x0b"
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def read_number(text):
    if text is None:
        return None
    core = text.strip(WS)
    if not NUMBER.fullmatch(core):
        return None
    try:
        return Decimal(core)
    except InvalidOperation:
        return None


def expected_amount(text):
    d = read_number(text)
    if d is None:
        return None
    cents = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return cents if abs(cents) < Decimal(10) ** 16 else None


def expected_units(text):
    d = read_number(text)
    if d is None:
        return None
    whole = int(d)  # truncates toward zero
    return whole if INT_MIN <= whole <= INT_MAX else None


def expected_units_bad(text):
    if text is None:
        return False
    d = read_number(text)
    return d is None or d != int(d) or not INT_MIN <= int(d) <= INT_MAX


pieces = st.sampled_from(["", " ", "\t", "+", "-", ".", "e", "E", "0", "1", "5", "9", "7",
                          "12", "00", ",", "x", "NaN", "two", "1e1", "2.0", "5.7", "-3"])
texts = st.one_of(st.none(), st.lists(pieces, max_size=6).map("".join),
                  st.decimals(allow_nan=False, allow_infinity=False, places=3,
                              min_value=-10 ** 6, max_value=10 ** 6).map(str))


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(texts, min_size=1, max_size=40))
def test_parsing_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select("t", amount("t").alias("a"), units("t").alias("u"),
                     amount_is_bad("t").alias("ab"), units_is_bad("t").alias("ub")).collect()
    for r in rows:
        t = r["t"]
        assert r["a"] == expected_amount(t), t
        assert r["u"] == expected_units(t), t
        assert bool(r["ab"]) == (t is not None and read_number(t) is None), t
        assert bool(r["ub"]) == expected_units_bad(t), t
