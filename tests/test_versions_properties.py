"""Current versions and revision histories against a plain-Python reading of the rules, on random
small tables with repeated rows, repeated keys and ties on the version time."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from incomelens.operators.versions import latest_versions, revision_history

T0 = dt.datetime(2024, 1, 1)

# Invented records for the test: (record_id, label, note, loaded_at hour).
ROW = st.tuples(
    st.integers(0, 4),
    st.sampled_from([">50K", "<=50K", None]),
    st.sampled_from(["a", "b", None]),
    st.integers(0, 3),
)


def _frame(spark, rows):
    data = [(k, lab, note, T0 + dt.timedelta(hours=h)) for k, lab, note, h in rows]
    return spark.createDataFrame(data, "record_id bigint, label string, note string, loaded_at timestamp")


def _expected_latest(rows):
    out = {}
    for key in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == key]
        latest = max(r[3] for r in mine)
        top = {r for r in mine if r[3] == latest}
        if len(top) == 1:
            k, lab, note, h = next(iter(top))
            out[key] = (lab, note, T0 + dt.timedelta(hours=h), len(mine), len(set(mine)))
    return out


@settings(max_examples=25, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=25))
def test_latest_versions_follow_the_rules(spark, rows):
    got = {
        r["record_id"]: (r["label"], r["note"], r["loaded_at"], r["n_rows"], r["n_versions"])
        for r in latest_versions(_frame(spark, rows), "record_id", "loaded_at").collect()
    }
    assert got == _expected_latest(rows)


@settings(max_examples=25, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=25))
def test_revision_history_names_exactly_the_changed_columns(spark, rows):
    got = {r["record_id"]: r for r in revision_history(_frame(spark, rows), "record_id", "loaded_at").collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        versions = {r for r in rows if r[0] == key}
        if len(versions) > 1:
            changed = sorted(c for c, i in (("label", 1), ("note", 2)) if len({v[i] for v in versions}) > 1)
            expected[key] = (len(versions), changed)
    assert {k: (r["n_versions"], r["changed_columns"]) for k, r in got.items()} == expected
