"""Structured Streaming jobs over arriving crawl lines and score-log rows.

Each job reads its source as a file stream, records progress in a checkpoint folder
below the shared folder and writes through ``foreachBatch``. Every micro-batch is one
partition ``batch_id=...`` of the output table (``lexiclass.sources.partitions``), so any Spark
reader can open it. When a restarted query repeats its last batch (same id, same files),
that partition is there already or is written now, so restarts neither lose nor repeat
rows. Running counts are kept in the query's state store; each batch publishes the whole
table (``complete`` mode; the tables are small: one row per day and label) and readers
take the newest.

Nothing is dropped for lateness: no watermark limits the counts, so a line published
months before it was fetched still counts on its fetch day. The de-duplication state
of redelivered score rows therefore grows with the number of distinct rows; the
session builder selects the RocksDB state store, which keeps that state on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexiclass.functions.text import utc_day
from lexiclass.operators import ingest as IN
from lexiclass.operators import metrics as MT
from lexiclass.operators.lexicon import dictionary_stats
from lexiclass.plans.models import pipeline_dir, score_articles
from lexiclass.plans.pipeline import StoredPipeline
from lexiclass.plans.scores import POSITIVE_LABELS
from lexiclass.session import job_dir
from lexiclass.sources import tables as TB
from lexiclass.sources import partitions

# A batch takes waiting files up to this size, so that catching up needs few batches however many files there are.
BATCH_BYTES = 1 << 30


def file_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving at ``path`` (a folder, a glob or one file) as a stream.

    A batch holds ``files_per_trigger`` files, or by default as many as fit into ``BATCH_BYTES``.
    The schema is taken from what is there now, so the stream never infers it per batch.
    """
    schema = spark.read.parquet(path).schema
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.schema(schema).option(*limit)
    if not _is_dir(spark, path):
        # A file stream lists a folder; watch the file's folder for that name only.
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The newest table a complete-mode writer published under ``path``."""
    return spark.read.parquet(partitions.newest(spark, path, "batch_id"))


# -- ingest ------------------------------------------------------------------------
def start_ingest(spark: SparkSession, source: str, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Clean arriving lines into ``out_dir/articles``; quarantine the rest."""
    lines = file_stream(spark, source)
    judged = IN.line_status(lines)

    def write(batch: DataFrame, batch_id: int) -> None:
        columns = ["line_id", "label", "title", "time", "content", "shard", "feed", "fetched_at"]
        partitions.write_batch(batch.where(F.col("status") == IN.OK).select(*columns), f"{out_dir}/articles", batch_id)
        columns = ["line_id", "status", "shard", "feed", "fetched_at", "value"]
        partitions.write_batch(batch.where(F.col("status") != IN.OK).select(*columns), f"{out_dir}/quarantine", batch_id)

    return _run(judged.writeStream.foreachBatch(write), f"{out_dir}/_checkpoint", available_now)


def stream_ingest_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Run the ingest stream over ``news_lines`` until it has caught up; return the articles."""
    out = out_dir or job_dir(spark, "stream_ingest", unique=True)
    q = start_ingest(spark, f"{folder}/{TB.NEWS_LINES}.parquet", out)
    q.awaitTermination()
    return spark.read.parquet(f"{out}/articles").select("line_id", "label", "title", "time", "content")


# -- scoring -----------------------------------------------------------------------
def start_classify(
    spark: SparkSession,
    source: str,
    pipeline_path: str,
    out_dir: str,
    available_now: bool = True,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Score arriving lines with the pipeline stored at ``pipeline_path`` (loaded once)."""
    pipeline = StoredPipeline.load(spark, pipeline_path)
    stats = dictionary_stats(pipeline.dictionary)
    lines = file_stream(spark, source, files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        partitions.write_batch(score_articles(pipeline, batch, stats), f"{out_dir}/predictions", batch_id)

    return _run(lines.writeStream.foreachBatch(write), f"{out_dir}/_checkpoint", available_now)


def stream_classify_lines(
    spark: SparkSession, folder: str, out_dir: str | None = None, pipeline_path: str | None = None
) -> DataFrame:
    """Score ``news_lines`` as a stream with the stored LR pipeline until it has caught up."""
    path = pipeline_path or pipeline_dir(spark, folder, "lr")
    out = out_dir or job_dir(spark, "stream_classify", unique=True)
    q = start_classify(spark, f"{folder}/{TB.NEWS_LINES}.parquet", path, out)
    q.awaitTermination()
    return spark.read.parquet(f"{out}/predictions").select("line_id", "predicted_label", "probability")


# -- running counts ------------------------------------------------------------------
def start_label_counts(spark: SparkSession, source: str, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Running articles per (fetch day, label), rewritten to ``out_dir/counts`` each batch."""
    arts = IN.clean_corpus(file_stream(spark, source), keep=("line_id", "fetched_at"))
    counts = arts.groupBy(utc_day(F.col("fetched_at")).alias("fetch_day"), "label").agg(F.count(F.lit(1)).alias("articles"))

    def write(batch: DataFrame, batch_id: int) -> None:
        partitions.write_batch(batch, f"{out_dir}/counts", batch_id)

    return _run(counts.writeStream.outputMode("complete").foreachBatch(write), f"{out_dir}/_checkpoint", available_now)


def stream_label_counts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or job_dir(spark, "stream_label_counts", unique=True)
    start_label_counts(spark, f"{folder}/{TB.NEWS_LINES}.parquet", out).awaitTermination()
    return read_current(spark, f"{out}/counts").select("fetch_day", "label", "articles")


def start_accuracy_by_day(spark: SparkSession, source: str, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Daily scored / reviewed / correct counts per task and model, redeliveries ignored."""
    rows = file_stream(spark, source).dropDuplicates(["score_id"])
    reviewed = F.col("actual").isNotNull()
    daily = rows.groupBy(utc_day(F.col("scored_at")).alias("score_day"), "task", "model").agg(
        F.count(F.lit(1)).alias("scored"),
        F.sum(F.when(reviewed, 1).otherwise(0)).cast("bigint").alias("reviewed"),
        F.sum(F.when(reviewed & (F.col("actual") == F.col("predicted")), 1).otherwise(0)).cast("bigint").alias("correct"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        partitions.write_batch(batch, f"{out_dir}/daily", batch_id)

    return _run(daily.writeStream.outputMode("complete").foreachBatch(write), f"{out_dir}/_checkpoint", available_now)


def stream_accuracy_by_day(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or job_dir(spark, "stream_accuracy", unique=True)
    start_accuracy_by_day(spark, f"{folder}/{TB.SCORE_LOG}.parquet", out).awaitTermination()
    daily = read_current(spark, f"{out}/daily")
    acc = F.when(F.col("reviewed") > 0, F.col("correct") / F.col("reviewed"))
    return daily.select("score_day", "task", "model", "scored", "reviewed", "correct", acc.alias("accuracy"))


# -- ranking quality by day ------------------------------------------------------------
_DAILY = ["score_day", "task", "model"]
_COUNTED = "score_id long, task string, model string, score double, is_positive boolean, score_day date"
_AREAS = "score_day date, task string, model string, positives long, negatives long, area_under_roc double, batch_id long"


def start_auc_by_day(
    spark: SparkSession, source: str, out_dir: str, available_now: bool = True, files_per_trigger: int | None = None
) -> StreamingQuery:
    """Keep the exact area under the ROC curve of each day, binary task and model up to date.

    Both tables are only ever appended to, and plain Spark readers can open them. ``out_dir/counted`` holds the rows
    that count, by day. After each batch the days it touched are ranked anew from there, and their figures
    appended to ``out_dir/areas``. A batch that is replayed after a restart appends the same
    rows again; rows equal in ``score_id`` count once, so it changes nothing.
    """
    counted, areas = f"{out_dir}/counted", f"{out_dir}/areas"
    spark.createDataFrame([], _AREAS).write.mode("ignore").parquet(areas)  # so that readers find a table before the first batch
    positive = F.create_map(*[F.lit(x) for pair in POSITIVE_LABELS.items() for x in pair])
    rows = file_stream(spark, source, files_per_trigger)
    rows = rows.where(F.col("task").isin(*POSITIVE_LABELS) & F.col("actual").isNotNull() & F.col("score").isNotNull()).select(
        "score_id",
        "task",
        "model",
        "score",
        (F.col("actual") == positive[F.col("task")]).alias("is_positive"),
        utc_day(F.col("scored_at")).alias("score_day"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # Dealt by day first, or every task would write a file for every day.
        batch.repartition("score_day").write.mode("append").partitionBy("score_day").parquet(counted)
        known = session.read.schema(_COUNTED).parquet(counted)
        touched = known.join(F.broadcast(batch.select("score_day").distinct()), "score_day", "left_semi")
        figures = MT.area_under_roc(touched.dropDuplicates(["score_id"]), _DAILY)
        figures.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(areas)

    return _run(rows.writeStream.foreachBatch(write), f"{out_dir}/_checkpoint", available_now)


def read_auc_by_day(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest figures of each day, task and model that :func:`start_auc_by_day` wrote."""
    figures = ["positives", "negatives", "area_under_roc"]
    newest = spark.read.schema(_AREAS).parquet(f"{out_dir}/areas").groupBy(*_DAILY)
    return newest.agg(F.max_by(F.struct(*figures), "batch_id").alias("newest")).select(*_DAILY, "newest.*")


def stream_score_log_auc_by_day(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Run the stream over ``score_log`` until it has caught up; return the daily areas."""
    out = out_dir or job_dir(spark, "stream_auc", unique=True)
    start_auc_by_day(spark, f"{folder}/{TB.SCORE_LOG}.parquet", out).awaitTermination()
    return read_auc_by_day(spark, out)
