"""Structured Streaming over the visit feed.

The feed is read as a stream of Parquet files with its declared schema, in
arrival order, and processed with the ``availableNow`` trigger: every file
present when the query starts is processed, in as many micro-batches as
``max_files_per_trigger`` gives, and the query stops. Progress is checkpointed
after each micro-batch, so a stopped query restarts from its checkpoint without
losing or repeating rows.

* Raw ingest and its quarantine go to Spark's file sink, which commits each
  micro-batch exactly once.
* The current-state mart and the counts are stateful streaming aggregations
  whose state lives in the state store; each micro-batch publishes the updated
  result as a new snapshot version.
* The history fold runs in ``foreachBatch``: each micro-batch's versions are
  merged into the stored history, intervals are recomputed, and the result is
  committed as one snapshot tagged with the batch id, so a replayed batch is
  recognised and not applied twice.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.keys import entity_key, required
from dimforge.functions.text import parse_ymd
from dimforge.plans import patients as P
from dimforge.plans.history_fold import fold_versions, new_versions, start_state
from dimforge.session import run_folder
from dimforge.sources.snapshots import SnapshotTable
from dimforge.sources.tables import table_path

VISIT_FEED_SCHEMA = ("feed_row BIGINT, feed_file STRING, received_at TIMESTAMP, "
                     + P.FEED_TEXT_SCHEMA)
ON_TIME_DAYS = 31


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The visit feed at ``path`` (a folder of arriving files, or one file) as a stream."""
    reader = spark.readStream.schema(VISIT_FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    parent = path.rstrip("/").rsplit("/", 1)[0]
    # A file source lists a folder; a glob naming the one file keeps the others out.
    return reader.option("basePath", parent).parquet(path + "*")


def _tagged(stream: DataFrame) -> DataFrame:
    tagged = P.with_reject_reason(P.cleaned_feed(stream, ("feed_row", "feed_file", "received_at")))
    return tagged.withColumn("visit_date", parse_ymd(F.col("last_visit_date")))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- raw ingest -----------------------------------------------------------------------

def raw_ingest(stream: DataFrame, root: str) -> tuple[str, str]:
    """Append accepted typed rows to ``<root>/raw`` and rejected rows to
    ``<root>/quarantine``; returns both folders."""
    tagged = _tagged(stream)
    accepted = tagged.where(F.col(P.REJECT_REASON).isNull()).select(
        "feed_row", *[parse_ymd(F.col(c)).alias(c) if c in ("birth_date", "last_visit_date")
                      else F.col(c) for c in P.FEED_COLUMNS])
    rejected = tagged.where(F.col(P.REJECT_REASON).isNotNull()).select(
        "feed_row", *P.FEED_COLUMNS, P.REJECT_REASON)
    raw, quarantine = f"{root}/raw", f"{root}/quarantine"
    queries = [
        accepted.writeStream.format("parquet").option("path", raw)
        .option("checkpointLocation", f"{root}/checkpoints/raw").trigger(availableNow=True).start(),
        rejected.writeStream.format("parquet").option("path", quarantine)
        .option("checkpointLocation", f"{root}/checkpoints/quarantine").trigger(availableNow=True).start(),
    ]
    for q in queries:
        _run(q)
    return raw, quarantine


def stream_raw_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted typed feed rows ingested from the feed as a stream."""
    root = run_folder(spark, "stream_raw_ingest")
    raw, _ = raw_ingest(feed_stream(spark, table_path(folder, "visit_feed")), root)
    return spark.read.parquet(raw)


# --- stateful aggregations published per micro-batch ---------------------------------------

def publish_each_batch(result: DataFrame, table: SnapshotTable, checkpoint: str,
                       output_mode: str = "complete") -> None:
    """Run a streaming aggregation and commit its full result after each micro-batch.

    A batch id already committed (a replay after a failure) is skipped.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch={batch_id}"
        if table.has_tag(tag):
            return
        table.write(batch, tag=tag)

    q = (result.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
         .foreachBatch(publish).trigger(availableNow=True).start())
    _run(q)


def current_state_stream(stream: DataFrame) -> DataFrame:
    """Streaming current-state mart: per key, the row with the latest visit date
    (undated last, ties to the highest feed_row), wherever it arrives."""
    accepted = _tagged(stream).where(F.col(P.REJECT_REASON).isNull())
    values = P.mart_values(accepted).withColumn(
        P.KEY, required(F.col(P.KEY), "accepted visit without insurance_number"))
    payload = [c for c in values.columns if c not in (P.KEY, "visit_date", "feed_row")]
    best = values.groupBy(P.KEY).agg(F.max(F.struct(
        F.col("visit_date").isNotNull().alias("has_date"), F.col("visit_date").alias("date"),
        F.col("feed_row").alias("row"), *[F.col(c) for c in payload])).alias("b"))
    return best.select(entity_key(F.col(P.KEY)).alias("id"),
                       *[F.col(f"b.{c}").alias(c) if c != P.KEY else F.col(P.KEY)
                         for c in P.CURRENT_COLUMNS[1:]])


def stream_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """The current-state mart maintained from the feed as a stream."""
    root = run_folder(spark, "stream_current_state")
    table = SnapshotTable(spark, f"{root}/patient_current")
    publish_each_batch(current_state_stream(feed_stream(spark, table_path(folder, "visit_feed"))),
                       table, f"{root}/checkpoint")
    return table.read()


def reject_counts_stream(stream: DataFrame) -> DataFrame:
    """Arriving and rejected rows per UTC day of arrival."""
    t = _tagged(stream)
    return t.groupBy(F.window("received_at", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(P.REJECT_REASON).isNotNull()).alias("rejected")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        F.col("rows").cast("bigint"), F.col("rejected").cast("bigint"))


def stream_reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and rejected rows per day of arrival, counted as the feed streams in."""
    root = run_folder(spark, "stream_reject_counts")
    table = SnapshotTable(spark, f"{root}/reject_counts")
    publish_each_batch(reject_counts_stream(feed_stream(spark, table_path(folder, "visit_feed"))),
                       table, f"{root}/checkpoint")
    return table.read()


def _on_time(col_received: str = "received_at") -> F.Column:
    limit = F.lit(86_400_000_000) * (F.unix_date(F.col("visit_date")) + F.lit(ON_TIME_DAYS))
    return F.unix_micros(F.col(col_received)) < limit


def visit_counts_stream(stream: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted dated visits per visit day split into on-time and late, plus the
    late rows themselves as a side output."""
    a = _tagged(stream).where(F.col(P.REJECT_REASON).isNull() & F.col("visit_date").isNotNull())
    a = a.withColumn("on_time", _on_time())
    counts = a.groupBy("visit_date").agg(
        F.count_if(F.col("on_time")).cast("bigint").alias("on_time"),
        F.count_if(~F.col("on_time")).cast("bigint").alias("late"))
    late = a.where(~F.col("on_time")).select("feed_row", P.KEY, "visit_date", "received_at")
    return counts, late


def stream_visit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """On-time and late accepted visits per visit day; late rows go to a side output."""
    root = run_folder(spark, "stream_visit_counts")
    path = table_path(folder, "visit_feed")
    counts, _ = visit_counts_stream(feed_stream(spark, path))
    _, late = visit_counts_stream(feed_stream(spark, path))
    side = (late.writeStream.format("parquet").option("path", f"{root}/late_rows")
            .option("checkpointLocation", f"{root}/checkpoints/late").trigger(availableNow=True).start())
    _run(side)
    table = SnapshotTable(spark, f"{root}/visit_counts")
    publish_each_batch(counts, table, f"{root}/checkpoints/counts")
    return table.read()


# --- history fold -------------------------------------------------------------------------

def fold_stream_into(history: SnapshotTable, stream: DataFrame, checkpoint: str) -> None:
    """Fold each micro-batch's new versions into the stored history and commit it."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch={batch_id}"
        if history.has_tag(tag):
            return
        history.write(fold_versions(history.read(), new_versions(batch)), tag=tag)

    q = (stream.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(apply).trigger(availableNow=True).start())
    _run(q)


def stream_history_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The stored history with the streamed feed folded in, intervals recomputed."""
    root = run_folder(spark, "stream_history_upsert")
    history = SnapshotTable(spark, f"{root}/patient_history")
    history.write(start_state(spark.read.parquet(table_path(folder, "patient_history"))))
    fold_stream_into(history, feed_stream(spark, table_path(folder, "visit_feed")),
                     f"{root}/checkpoint")
    return history.read().select(*P.HISTORY_COLUMNS)
