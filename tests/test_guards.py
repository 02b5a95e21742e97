"""Guarded replays, the impact of schema changes and trial runs of the daily
job, against sequential models in plain Python."""

from __future__ import annotations

from collections import Counter
from datetime import date

import duckdb
import pytest

from feedline.contract import load_contract, type_name
from feedline.operators.evolve import ChangesetError, apply_changeset
from feedline.plans import guards, impact
from tests import feed_model as M
from tests.compare import assert_same, rows_of
from tests.conftest import data
from tests.test_changes import CONVERT
from tests.test_schema import requested


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def case(request):
    folder = data(request.param)
    return folder, M.load_uploads(folder)


def test_a_held_run_has_no_effect_on_later_ones():
    import pyarrow as pa

    runs = [("a", 1, ["x"]), ("a", 2, ["x", "y"]), ("a", 3, ["x"]), ("a", 4, ["y"]), ("a", 5, ["x", "y"]), ("b", 6, []), ("b", 7, ["y"])]
    whole = pa.RecordBatch.from_pylist([{"output_bucket": t, "run_id": n, "filled": f} for t, n, f in runs])
    expected = [(1, [], 1), (2, [], 2), (3, ["y"], 2), (4, ["x"], 2), (5, [], 5), (6, [], 6), (7, [], 7)]
    for size in (1, 3, 7):
        batches = [whole.slice(i, size) for i in range(0, 7, size)]
        found = [r for b in guards.decided_runs(iter(batches)) for r in b.to_pylist()]
        assert [(r["run_id"], r["lost"], r["live_run_id"]) for r in found] == expected


def test_impact_matches_reading_the_drops_under_each_contract(spark, case):
    folder, uploads = case
    current = list(M.current_drops(uploads).values())
    contract = load_contract(spark, folder)

    def filled(name, kind):
        total = 0
        for u in current:
            names = [M.norm(h) for h in u.header]
            at = names.index(name) if name in names else None
            total += sum(at is not None and at < len(f) and CONVERT[kind](f[at]) is not None for _, f in u.data)
        return total

    expected = Counter()
    for changeset, item in requested(folder).items():
        try:
            after = apply_changeset(contract, [c for _, c in item["changes"]])
        except ChangesetError:
            continue
        old, new = ({f.name: type_name(f.dataType) for f in c.fields} for c in (contract, after))
        for name in old.keys() | new.keys():
            if old.get(name) != new.get(name):
                change = "added" if name not in old else "deleted" if name not in new else "retyped"
                counts = [filled(name, types[name]) if name in types else 0 for types in (old, new)]
                expected[(changeset, name, change, *counts)] += 1
    assert {r[2] for r in expected} >= {"added", "deleted"} and any(r[2] == "added" and r[4] for r in expected)
    assert_same(rows_of(impact.changeset_impact(spark, folder)), expected)
