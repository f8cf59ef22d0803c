"""Tables that jobs write besides returning their result."""

import pytest
from helpers import listings
from kerbside.operators.filters import validation_flags


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_a_line_break_makes_year_and_price_invalid(spark):
    found = validation_flags(listings(spark, [{}, {"year": "2015\n"}, {"price_in_euro": "200\n"}, {"price_in_euro": "200.5"}]))
    assert [r["valid"] for r in found.orderBy("row_id").collect()] == [True, False, False, True]
