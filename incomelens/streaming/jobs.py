"""Structured Streaming jobs over arriving census records and scoring requests.

Every job checkpoints its progress to the folder the caller gives, so a stopped job restarts
where it left off. Sinks are idempotent under micro-batch replay: each batch writes a partition of
its own, and upserted tables are merged by key when they are read (``merge``). Requests are told
apart by key in the table, not by state under a watermark, so one that arrives late is never lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from incomelens.functions.cleaning import canonical_column
from incomelens.functions.time import seconds_between, utc_date
from incomelens.operators import model as mdl
from incomelens.operators.versions import apply_corrections
from incomelens.streaming import merge

CENSUS_KEY = "record_id"
REQUEST_KEY = "request_id"


def parquet_stream(spark: SparkSession, landing: str, schema, files_per_trigger: int = 1000) -> DataFrame:
    """A stream of the parquet files arriving under ``landing`` (oldest files first)."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )


def _run(writer, trigger_once: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def census_upsert(
    stream: DataFrame, target: str, checkpoint: str, *, available_now: bool = True
) -> StreamingQuery:
    """Upsert each arriving record into ``target``: a later loaded_at replaces the stored version.

    Within a batch, and against the stored version, the greatest (loaded_at, row) wins, so an
    identical row changes nothing and the result does not depend on batch boundaries.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge.upsert(batch, target, batch_id, [CENSUS_KEY], ["loaded_at"])

    writer = stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def census_class_counts(
    stream: DataFrame, target: str, checkpoint: str, *, available_now: bool = True
) -> StreamingQuery:
    """Store the distinct rows of each batch in ``target``, for ``class_counts_result`` to count.

    Repeats are told apart in the table, however late they land.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        merge.write_batch_partition(batch.distinct(), target, batch_id)

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def class_counts_result(spark: SparkSession, target: str) -> DataFrame:
    """Distinct rows per cleaned label among those stored so far; exact repeats count once."""
    rows = spark.read.parquet(target).drop(merge.BATCH).distinct()
    return rows.groupBy(canonical_column("label").alias("label")).agg(F.count(F.lit(1)).alias("n"))


LATE_AFTER_SECONDS = 2 * 3600
CHANNELS = ("api", "batch", "form")
_EARLINESS = "_earliness"  # greater for earlier deliveries
_CORRECTION_ORDER = ["updated_at", "update_id"]


_MICROS_PER_HOUR = 3_600_000_000


def hour_start(ts: str) -> F.Column:
    """Start of the UTC hour holding ``ts`` (epoch-aligned, independent of the session time zone)."""
    micros = F.unix_micros(F.col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def request_volume(
    stream: DataFrame,
    on_time_target: str,
    late_target: str,
    checkpoint: str,
    *,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Hourly request counts by requested_at; requests received over 2 hours late are counted apart.

    On-time requests go through a windowed aggregate whose state is bounded by a 2-hour watermark
    on requested_at; its sink is an upsert keyed by window start. Late requests need no state: they
    are upserted by request_id, and the result counts them.
    """
    delay = seconds_between(F.col("received_at"), F.col("requested_at"))

    on_time = (
        stream.where(delay <= LATE_AFTER_SECONDS)
        .withWatermark("requested_at", "2 hours")
        .dropDuplicates([REQUEST_KEY, "requested_at"])
        .groupBy(F.window("requested_at", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            *[F.count_if(F.col("channel") == c).alias(f"n_{c}") for c in CHANNELS],
        )
        .select(F.col("w.start").alias("window_start"), "n_requests", *[f"n_{c}" for c in CHANNELS])
    )
    late = stream.where(delay > LATE_AFTER_SECONDS).select(
        REQUEST_KEY, hour_start("requested_at").alias("window_start")
    )

    def upsert_on_time(batch: DataFrame, batch_id: int) -> None:
        stamped = batch.withColumn("_batch", F.lit(batch_id).cast("long"))
        merge.upsert(stamped, on_time_target, batch_id, ["window_start"], ["_batch"])

    def upsert_late(batch: DataFrame, batch_id: int) -> None:
        merge.upsert(batch, late_target, batch_id, [REQUEST_KEY], ["window_start"])

    writers = [
        on_time.writeStream.outputMode("update")
        .foreachBatch(upsert_on_time)
        .option("checkpointLocation", f"{checkpoint}/on_time"),
        late.writeStream.foreachBatch(upsert_late).option("checkpointLocation", f"{checkpoint}/late"),
    ]
    return [_run(w, available_now) for w in writers]


def request_volume_result(spark: SparkSession, on_time_target: str, late_target: str) -> DataFrame:
    """Join the two sinks: one row per window with any request, zeros where a side is absent."""
    on_cols = ["n_requests", *[f"n_{c}" for c in CHANNELS]]
    try:
        on_time = merge.read_table(spark, on_time_target, ["window_start"], ["_batch"]).select("window_start", *on_cols)
    except AnalysisException:
        on_time = spark.createDataFrame([], "window_start timestamp, " + ", ".join(f"{c} bigint" for c in on_cols))
    try:
        late = merge.read_table(spark, late_target, [REQUEST_KEY], ["window_start"])
        late = late.groupBy("window_start").agg(F.count(F.lit(1)).alias("n_late"))
    except AnalysisException:
        late = spark.createDataFrame([], "window_start timestamp, n_late bigint")
    joined = on_time.join(late, "window_start", "full")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "window_start",
        F.coalesce("n_requests", zero).alias("n_requests"),
        F.coalesce("n_late", zero).cast("bigint").alias("n_late"),
        *[F.coalesce(f"n_{c}", zero).alias(f"n_{c}") for c in CHANNELS],
    )


def _clean_predictors(df: DataFrame, model: mdl.FittedModel) -> DataFrame:
    return df.select(*[canonical_column(c).alias(c) if c in model.spec.predictors else F.col(c) for c in df.columns])


def score_stream(
    stream: DataFrame,
    model: mdl.FittedModel,
    target: str,
    checkpoint: str,
    *,
    available_now: bool = True,
) -> StreamingQuery:
    """Score each request with the model and upsert it by request_id, however late it arrives.

    Of repeated deliveries, the one received first stays.
    """
    scored = mdl.score(model, _clean_predictors(stream, model))
    request_date = utc_date(F.col("requested_at")).alias("request_date")
    earliness = F.negative(F.unix_micros("received_at")).alias(_EARLINESS)
    out = scored.select(REQUEST_KEY, "received_at", request_date, "probability", "predicted_label", "status", earliness)

    def write(batch: DataFrame, batch_id: int) -> None:
        merge.upsert(batch, target, batch_id, [REQUEST_KEY], [_EARLINESS])

    writer = out.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def scored_requests_result(spark: SparkSession, target: str) -> DataFrame:
    """Every distinct request scored so far, with the time of its first delivery."""
    return merge.read_table(spark, target, [REQUEST_KEY], [_EARLINESS]).drop(_EARLINESS)


def daily_prediction_result(spark: SparkSession, target: str) -> DataFrame:
    """Distinct requests per (UTC request date, predicted class) among those that ``score_stream`` wrote."""
    scored = scored_requests_result(spark, target)
    return scored.groupBy("request_date", "predicted_label").agg(F.count(F.lit(1)).alias("n"))


def correction_winners(
    stream: DataFrame, target: str, checkpoint: str, *, available_now: bool = True
) -> StreamingQuery:
    """Keep, per record, the winning label correction as corrections arrive.

    A correction counts when its cleaned label is usable; the winner has the greatest updated_at,
    ties by greatest update_id. Each batch upserts into ``target`` keyed by record_id with that
    order, so repeated rows, arrival order and batch boundaries change nothing.
    """
    usable = stream.select(
        CENSUS_KEY, "update_id", canonical_column("label").alias("label"), "updated_at"
    ).where(F.col("label").isNotNull())

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge.upsert(batch, target, batch_id, [CENSUS_KEY], _CORRECTION_ORDER)

    writer = usable.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def corrected_labels_result(spark: SparkSession, records: DataFrame, target: str) -> DataFrame:
    """Current records with the streamed winning corrections merged in (label and its source)."""
    winners = merge.read_table(spark, target, [CENSUS_KEY], _CORRECTION_ORDER).select(
        CENSUS_KEY, F.col("label").alias("corrected_label"), "update_id"
    )
    return apply_corrections(records, winners, CENSUS_KEY, "label", "update_id")
