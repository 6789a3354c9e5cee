"""Streams whose files land out of order, and batches that fail half-way."""

import pytest

from incomelens.operators import model as mdl
from incomelens.spec import CENSUS
from incomelens.streaming import jobs, merge
from pyspark.sql import functions as F

from tests.compare import people


def test_requests_are_scored_however_late_they_land(spark, scratch):
    model = mdl.fit(people(spark), CENSUS)
    at = F.timestamp_seconds(F.lit(1_700_000_000) + F.col("request_id") * 3600)
    requests = people(spark).drop("label").withColumn("request_id", F.col("record_id"))
    requests = requests.withColumns({"requested_at": at, "received_at": at})
    landing, target = f"{scratch}/landing", f"{scratch}/scored"
    again = requests.withColumn("received_at", F.expr("received_at + INTERVAL 1 DAY"))
    for part in (requests.where("request_id >= 100"), again.where("request_id < 120")):  # the earlier ones land last, some again
        part.write.mode("append").parquet(landing)
        stream = jobs.parquet_stream(spark, landing, requests.schema)
        jobs.score_stream(stream, model, target, f"{scratch}/checkpoint").awaitTermination()
    found = jobs.scored_requests_result(spark, target)
    assert sorted(row.request_id for row in found.collect()) == list(range(200))
    first = found.join(requests.select("request_id", "received_at"), ["request_id", "received_at"])
    assert sorted(row.request_id for row in first.collect()) == list(range(100, 200))  # not replaced by the later delivery
    assert jobs.daily_prediction_result(spark, target).agg(F.sum("n")).first()[0] == 200


def test_rows_count_in_their_class_however_late_they_land(spark, scratch):
    loaded_at = F.timestamp_seconds(F.lit(1_700_000_000) + F.col("record_id") * 3600)
    rows = people(spark).withColumn("loaded_at", loaded_at)
    landing, target = f"{scratch}/landing", f"{scratch}/rows"
    for part in (F.col("record_id") >= 100, F.col("record_id") < 120):  # the earlier ones land last, some again
        rows.where(part).write.mode("append").parquet(landing)
        stream = jobs.parquet_stream(spark, landing, rows.schema)
        jobs.census_class_counts(stream, target, f"{scratch}/checkpoint").awaitTermination()
    found = {row.label: row.n for row in jobs.class_counts_result(spark, target).collect()}
    assert sum(found.values()) == 200 and len(found) == rows.select("label").distinct().count()


def test_a_failed_batch_loses_no_stored_row(spark, scratch):
    target = f"{scratch}/table"

    def rows(*pairs):
        return spark.createDataFrame(pairs, "k long, v long")

    def stored():
        return sorted(map(tuple, merge.read_table(spark, target, ["k"], ["v"]).collect()))

    merge.upsert(rows((1, 1), (2, 1)), target, 0, ["k"], ["v"])
    with pytest.raises(Exception, match="made to fail"):
        failing = F.when(F.col("k") == 3, F.raise_error(F.lit("made to fail")).cast("long")).otherwise(F.col("v"))
        broken = rows((1, 2), (3, 1)).withColumn("v", failing)
        merge.upsert(broken, target, 1, ["k"], ["v"])
    assert stored() == [(1, 1), (2, 1)]
    for _ in range(2):  # the replay, and a replay of that
        merge.upsert(rows((1, 2), (3, 1)), target, 1, ["k"], ["v"])
        assert stored() == [(1, 2), (2, 1), (3, 1)]
