"""Wide rows of listings don't travel further than they must."""

import hashlib
import math
import re
from collections import defaultdict

from helpers import listings
from kerbside.operators.split import stratified_split
from kerbside.plans import cleaning


def shuffled(df, capsys) -> str:
    """The columns that the plan of ``df`` moves between tasks."""
    capsys.readouterr()
    df.explain("formatted")
    return " ".join(re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out))


def test_split_moves_no_whole_rows(spark, capsys):
    rows = [(i, None if i % 10 == 0 else f"m{i % 7}", "made up") for i in range(300)] + [(300, "alone", "made up")]
    split = stratified_split(spark.createDataFrame(rows, "row_id long, model string, wide string"))
    moved = shuffled(split, capsys)
    assert "stratum" in moved and "wide" not in moved
    strata = defaultdict(list)
    for i, model, _ in rows:
        strata[model].append((hashlib.md5(f"42:{i}".encode()).hexdigest(), i))
    test = {i for s in strata.values() if len(s) > 1 for _, i in sorted(s)[: math.ceil(0.2 * len(s))]}
    found = {r["row_id"]: r["split"] for r in split.collect()}
    assert found == {i: "test" if i in test else "train" for i, _, _ in rows}


def test_captures_are_compared_by_a_digest(spark, capsys):
    # Made-up captures: the first two are equal, the others differ in one text each.
    base = dict(brand="audi", model="a3", year="2015", fuel_type="Diesel", price_in_euro="100", fuel_consumption_g_km="120 g/km")
    texts = [("ab", "c"), ("ab", "c"), ("a", "bc"), ("", "abc"), (None, "abc")]
    raw = listings(spark, [{**base, "row_id": i, "color": c, "offer_description": t} for i, (c, t) in enumerate(texts)])
    for recipe in (cleaning.all_fuels_recipe, cleaning.for_imputation_recipe):
        found = recipe(raw)
        moved = shuffled(found, capsys)
        assert "__key" in moved and "offer_description" not in moved
        assert sorted((r["row_id"], r["color"]) for r in found.select("row_id", "color").collect()) == [(0, "ab"), (2, "a"), (3, ""), (4, None)]
