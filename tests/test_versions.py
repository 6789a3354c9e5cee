"""Current versions, revisions and corrections on small invented records."""

from __future__ import annotations

import datetime as dt

from incomelens.operators.versions import apply_corrections, latest_versions, revision_history, winning_corrections

T0 = dt.datetime(2024, 1, 1)


def _records(spark, rows):
    # Invented records for the test: (record_id, label, note, loaded_at hour).
    data = [(k, lab, note, T0 + dt.timedelta(hours=h)) for k, lab, note, h in rows]
    return spark.createDataFrame(data, "record_id bigint, label string, note string, loaded_at timestamp")


ROWS = [
    (1, "<=50K", None, 1),
    (1, "<=50K", None, 1),  # exact repeat
    (1, ">50K", None, 2),  # later version wins
    (2, "<=50K", "a", 5),
    (2, ">50K", "a", 5),  # two different latest rows: ambiguous
    (3, None, None, 3),
]


def test_latest_versions(spark):
    got = {r["record_id"]: r for r in latest_versions(_records(spark, ROWS), "record_id", "loaded_at").collect()}
    assert set(got) == {1, 3}
    assert got[1]["label"] == ">50K" and got[1]["n_rows"] == 3 and got[1]["n_versions"] == 2
    assert got[3]["n_rows"] == 1 and got[3]["n_versions"] == 1


def test_latest_versions_ignore_order_and_partitioning(spark):
    df = _records(spark, ROWS)
    a = sorted(map(tuple, latest_versions(df, "record_id", "loaded_at").collect()))
    b = sorted(map(tuple, latest_versions(df.repartition(5).orderBy("note"), "record_id", "loaded_at").collect()))
    assert a == b


def test_revision_history_names_changed_columns(spark):
    got = {r["record_id"]: r for r in revision_history(_records(spark, ROWS), "record_id", "loaded_at").collect()}
    assert set(got) == {1, 2}
    assert got[1]["changed_columns"] == ["label"] and got[1]["label_changed"]
    assert got[1]["n_versions"] == 2


def test_corrections_latest_wins_ties_by_id_and_replays_change_nothing(spark):
    records = spark.createDataFrame([(1, "<=50K"), (2, "<=50K"), (3, ">50K")], "record_id bigint, label string")
    t = T0
    # Invented corrections for the test.
    updates = spark.createDataFrame(
        [
            (10, 1, ">50K", t),
            (11, 1, "<=50K", t),  # same time, greater id wins
            (12, 2, None, t),  # unusable label
            (13, 9, ">50K", t),  # names no record
        ],
        "update_id bigint, record_id bigint, label string, updated_at timestamp",
    )
    winners = winning_corrections(updates, "record_id", "label", "updated_at", "update_id")
    once = sorted(map(tuple, apply_corrections(records, winners, "record_id", "label", "update_id").collect()))
    twice_updates = updates.unionByName(updates)
    winners2 = winning_corrections(twice_updates, "record_id", "label", "updated_at", "update_id")
    twice = sorted(map(tuple, apply_corrections(records, winners2, "record_id", "label", "update_id").collect()))
    assert once == twice
    assert once == [(1, "<=50K", "correction", 11), (2, "<=50K", "record", None), (3, ">50K", "record", None)]


def test_label_correction_job_rerun_writes_the_same_tables(spark, small_dir, scratch):
    from incomelens.plans import records

    first = sorted(map(tuple, records.apply_label_corrections(spark, small_dir, output=scratch).collect()))
    orphans = spark.read.parquet(f"{scratch}/orphans").count()
    second = sorted(map(tuple, records.apply_label_corrections(spark, small_dir, output=scratch).collect()))
    assert first == second
    assert spark.read.parquet(f"{scratch}/orphans").count() == orphans
    census_ids = spark.read.parquet(f"{small_dir}/census_records.parquet").select("record_id").distinct()
    assert spark.read.parquet(f"{scratch}/orphans").join(census_ids, "record_id").count() == 0


def test_latest_versions_carry_one_row_and_tell_moved_nulls_apart(spark):
    import datetime as dt

    from incomelens.operators import versions

    # Invented records for the test: the two latest rows of record 1 hold the same value in different columns.
    time = dt.datetime(2024, 1, 1)
    rows = [(1, "x", None, time), (1, None, "x", time), (2, "x", None, time), (2, "x", None, time)]
    df = spark.createDataFrame(rows, "record_id long, sex string, note string, loaded_at timestamp")
    for keep in (["record_id"], ["record_id", "sex"]):
        got = versions.latest_versions(df, "record_id", "loaded_at", with_counts=False, keep=keep)
        assert [r["record_id"] for r in got.collect()] == [2]
    least = df.agg(*versions._latest(df, "loaded_at", ["record_id", "sex"])).schema["_lo"].dataType
    assert least.names == ["t", "version"]
