"""Exact quotients against Python's decimal arithmetic on many signed pairs."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st

from tiffin.functions.exact import at_least, at_most, quotient_units, ratio

BIG = 10**15
pairs = st.lists(
    st.tuples(
        st.one_of(st.integers(-1000, 1000), st.integers(-BIG, BIG)),
        st.one_of(st.integers(-1000, 1000), st.integers(-BIG, BIG)),
    ),
    min_size=1,
    max_size=300,
)


def expected_units(a: int, b: int, places: int):
    if b == 0:
        return None
    with localcontext() as ctx:
        ctx.prec = 80
        q = (Decimal(a) / Decimal(b)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    return int(q.scaleb(places))


@settings(max_examples=8, deadline=None)
@given(pairs)
def test_quotients_match_decimal(spark, data):
    # Ties (exact halves) are added on purpose: 1/8 to 3 places, -5/8 and 25/200.
    data = data + [(1, 8), (-5, 8), (25, 200), (23, 160), (57, 200), (0, 7), (5, 0)]
    df = spark.createDataFrame(data, "a long, b long")
    got = df.select(
        quotient_units("a", "b", 2).alias("u2"),
        quotient_units("a", "b", 4).alias("u4"),
        ratio("a", "b", 4).alias("r4"),
        at_most("a", "b", 0.1).alias("le"),
        at_least("a", "b", 0.1).alias("ge"),
    ).collect()
    for (a, b), row in zip(data, got):
        assert row["u2"] == expected_units(a, b, 2), (a, b)
        assert row["u4"] == expected_units(a, b, 4), (a, b)
        if b != 0:
            assert row["r4"] == expected_units(a, b, 4) / 10_000
        exact = None if b <= 0 else Decimal(a) / Decimal(b)
        assert row["le"] == (exact is not None and exact <= Decimal("0.1")), (a, b)
        assert row["ge"] == (exact is not None and exact >= Decimal("0.1")), (a, b)
