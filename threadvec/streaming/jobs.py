"""Streaming jobs over arriving dump lines.

Every job consumes a streaming DataFrame (dump lines with ``dump_file``,
``line_no``, ``line``, ``received_at``; or lookup requests), keeps its
progress in a checkpoint folder and writes each micro-batch with
``foreachBatch`` into a folder named after the batch id, replacing it.
Spark replays a batch with the same id and the same data after a failure,
so a replay rewrites the same folder: restarts neither lose nor duplicate
rows.  Readers take the union of batch folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadvec.operators import store as store_ops
from threadvec.session import path_exists
from threadvec.sources import dump


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"


def _run(stream: DataFrame, checkpoint: str, handle) -> None:
    """Runs ``handle(batch_df, batch_id)`` until the available input is drained."""
    query: StreamingQuery = (stream.writeStream.foreachBatch(handle)
                             .option("checkpointLocation", checkpoint)
                             .trigger(availableNow=True).start())
    query.awaitTermination()


def run_ingest(lines: DataFrame, table_path: str, quarantine_path: str, checkpoint: str) -> None:
    """Converts arriving lines: good rows to the comment table, bad lines to quarantine."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = dump.parsed(dump.spread_lines(batch)).persist()
        good = dump.to_comments(parsed.where(F.col("reason").isNull()), keep_extra=True)
        good.write.mode("overwrite").parquet(_batch_dir(table_path, batch_id))
        bad = parsed.where(F.col("reason").isNotNull()).select("dump_file", "line_no", "reason",
                                                                "line")
        bad.write.mode("overwrite").parquet(_batch_dir(quarantine_path, batch_id))
        parsed.unpersist()
    _run(lines, checkpoint, handle)


def read_batches(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(root)
    return df.select(*columns) if columns else df


def utc_day(ts) -> F.Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def run_daily_counts(lines: DataFrame, out_path: str, checkpoint: str,
                     lateness: str = "48 hours") -> None:
    """Distinct ids per community and UTC day of creation, dropping late lines.

    A line is late when it arrives more than ``lateness`` after its creation
    time.  The watermark lets Spark drop deduplication and window state older
    than the bound.  It follows the creation times, but never runs ahead of the
    arrival times, so a line dated in the future makes no later line late;
    lines are read in arrival order, so on-time lines are never behind it.
    Each batch appends the updated counts; the latest update of a window is its count.
    """
    p = dump.parsed(lines).where(F.col("reason").isNull())
    rows = p.select(
        F.try_variant_get("_v", "$.subreddit", "string").alias("community"),
        F.try_variant_get("_v", "$.id", "string").alias("id"),
        dump.epoch_time(F.col("_v"), "created_utc").alias("created"),
        "received_at")
    on_time = rows.where(F.col("community").isNotNull() & F.col("created").isNotNull()
                         & (F.col("received_at") <= F.col("created") + F.expr(
                             f"INTERVAL {lateness}"))).select("community", "id", "created")
    # Of several watermarks Spark follows the lowest.  This one sees every arrival and adds no row.
    arrivals = (lines.select("received_at").withWatermark("received_at", lateness)
                .where(F.unix_seconds("received_at") < dump.FIRST_SECOND)
                .select(F.lit("").alias("community"), F.lit("").alias("id"), F.col("received_at").alias("created")))
    dedup = (on_time.withWatermark("created", lateness).union(arrivals)
             .withColumn("day", utc_day("created"))
             .dropDuplicatesWithinWatermark(["community", "day", "id"]))
    counts = dedup.groupBy(F.window("created", "1 day"), "community").agg(
        F.count(F.lit(1)).alias("n_comments"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        (batch.select("community", utc_day(F.col("window.start")).alias("day"), "n_comments",
                      F.lit(batch_id).cast("long").alias("batch_id"))
         .write.mode("overwrite").parquet(_batch_dir(out_path, batch_id)))

    query = (counts.writeStream.outputMode("update").foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def latest_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """``(community, day, n_comments)`` from the update log: the last update per window wins."""
    log = spark.read.parquet(out_path)
    best = log.groupBy("community", "day").agg(
        F.max(F.struct("batch_id", "n_comments")).alias("_b"))
    return best.select("community", "day", F.col("_b.n_comments").alias("n_comments"))


def run_lookups(requests: DataFrame, current_store: DataFrame, out_path: str,
                checkpoint: str) -> None:
    """Answers arriving lookup requests against the current store content."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        store_ops.lookup(batch, current_store).write.mode("overwrite").parquet(
            _batch_dir(out_path, batch_id))
    _run(requests, checkpoint, handle)


def _first_beyond(counts: DataFrame, before: DataFrame, max_count: int) -> DataFrame:
    """``(community, at, before)``: when the running count first exceeds ``max_count``, and the count until then.

    ``counts`` are ``(community, at, n)``, ``before`` the starting counts ``(community, before)``.
    """
    running = F.sum("n").over(Window.partitionBy("community").orderBy("at"))
    reached = counts.join(before, "community").withColumn("after", F.col("before") + running)
    return (reached.where((F.col("after") > max_count) & (F.col("after") - F.col("n") <= max_count))
            .select("community", "at", (F.col("after") - F.col("n")).alias("before")))


def crossings(rows: DataFrame, known: DataFrame, max_count: int) -> DataFrame:
    """``(community, added, before, crossed_at)`` of the communities in ``rows (community, received_at)``.

    ``known (community, before)`` are the counts so far, 0 where missing.  Rows are counted by minute first; only
    the minute in which a community crosses ``max_count`` is looked at more closely, so
    a busy community's rows are never put in order.
    """
    minute = F.date_trunc("minute", "received_at").alias("at")
    by_minute = rows.groupBy("community", minute).agg(F.count(F.lit(1)).alias("n"))
    summary = (by_minute.groupBy("community").agg(F.sum("n").alias("added")).join(known, "community", "left")
               .withColumn("before", F.coalesce("before", F.lit(0))))
    crossing = summary.where((F.col("before") <= max_count) & (F.col("before") + F.col("added") > max_count))
    minutes = _first_beyond(by_minute, crossing.select("community", "before"), max_count)
    within = (rows.select("community", "received_at", minute).join(minutes.select("community", "at"), ["community", "at"], "left_semi")
              .groupBy("community", F.col("received_at").alias("at")).agg(F.count(F.lit(1)).alias("n")))
    moments = _first_beyond(within, minutes.select("community", "before"), max_count)
    return summary.join(moments.select("community", F.col("at").alias("crossed_at")), "community", "left")


def run_activity(lines: DataFrame, base_counts: DataFrame, out_path: str, checkpoint: str,
                 max_count: int) -> None:
    """Records, per batch, the running count of each community and when it crossed ``max_count``.

    Counts before the batch come from the starting counts plus earlier
    batches' increments.  Only communities seen in the batch are touched.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        p = dump.parsed(dump.spread_lines(batch)).where(F.col("reason").isNull())
        rows = p.select(F.try_variant_get("_v", "$.subreddit", "string").alias("community"),
                        "received_at").where(F.col("community").isNotNull()).persist()
        earlier = _earlier_increments(spark, out_path, batch_id)
        known = (base_counts.select("community", "n_comments")
                 .unionByName(earlier.withColumnRenamed("added", "n_comments"))
                 .groupBy("community").agg(F.sum("n_comments").alias("before")))
        (crossings(rows, known, max_count).withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(_batch_dir(out_path, batch_id)))
        rows.unpersist()
    _run(lines, checkpoint, handle)


def _earlier_increments(spark: SparkSession, out_path: str, batch_id: int) -> DataFrame:
    if batch_id == 0 or not path_exists(spark, out_path):
        return spark.createDataFrame([], "community string, added long")
    log = spark.read.parquet(out_path).where(F.col("batch_id") < batch_id)
    return log.groupBy("community").agg(F.sum("added").alias("added"))


def became_active(spark: SparkSession, out_path: str, base_counts: DataFrame,
                  max_count: int) -> DataFrame:
    """``(community, became_active_at, final_count)`` for communities that crossed the bound."""
    log = spark.read.parquet(out_path)
    added = log.groupBy("community").agg(F.sum("added").alias("added"),
                                         F.min("crossed_at").alias("became_active_at"))
    final = (added.join(base_counts, "community", "left")
             .select("community", "became_active_at",
                     (F.coalesce("n_comments", F.lit(0)) + F.col("added")).alias("final_count"),
                     F.coalesce("n_comments", F.lit(0)).alias("_start")))
    return (final.where((F.col("_start") <= max_count) & (F.col("final_count") > max_count))
            .select("community", "became_active_at", "final_count"))
