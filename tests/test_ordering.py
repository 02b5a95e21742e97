"""``first_by`` picks the same row as sorting each group and taking the
first, on random rows with nulls, NaN and ties."""

from __future__ import annotations

import math
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from feedline.operators.ordering import Key, first_by


def sort_key(value, descending, nulls_last):
    # Spark's order: nulls at one end, NaN above every number.
    if value is None:
        return (1 if nulls_last else -1,)
    if isinstance(value, float) and math.isnan(value):
        rank = (1, 0.0)
    elif isinstance(value, float):
        rank = (0, value)
    elif isinstance(value, date):
        rank = (0, value.toordinal())
    else:
        rank = (0, value)
    if descending:
        rank = (-rank[0], -rank[1])
    return (0, *rank)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_first_by_matches_sorting(spark, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(400):
        rows.append(
            (
                rng.randint(0, 20),
                rng.choice([None, rng.randint(-3, 3)]),
                rng.choice([None, float("nan"), rng.choice([-1.5, 0.0, 2.0, float("inf")])]),
                rng.choice([None, date(2024, 1, rng.randint(1, 5))]),
                rng.choice([None, "a", "b", "B", "ä"]),
                i,
            )
        )
    df = spark.createDataFrame(rows, "g int, n bigint, d double, day date, s string, id int")
    order = [Key("day", descending=True), Key("d", descending=True), Key("n", descending=True), Key("s")]
    got = {r.g: r.id for r in first_by(df, ["g"], order, ["id"]).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        members = [r for r in rows if r[0] == g]
        members.sort(
            key=lambda r: (
                sort_key(r[3], True, True),
                sort_key(r[2], True, True),
                sort_key(r[1], True, True),
                sort_key(r[4], False, True),
                r[5],
            )
        )
        expected[g] = members[0][5]
    assert got == expected
    assert df.select(F.count(F.lit(1))).first()[0] == 400
