"""Term counts per crawl month in a stored table that only ever reads new lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.functions import text as T
from lexiclass.operators import features as FT
from lexiclass.operators import ingest as IN
from lexiclass.plans import corpus as CP
from lexiclass.plans.pipeline import segment_corpus
from lexiclass.session import job_dir
from lexiclass.sources import partitions

_STORED = "line_id long, month date, term string, term_count long, version long, part string"


def _stored(spark: SparkSession, table: str, part: str) -> DataFrame:
    return spark.read.schema(_STORED).parquet(table).where(F.col("part") == part)


def add_lines(spark: SparkSession, lines: DataFrame, dictionary: DataFrame, stopwords: list[str], table: str) -> None:
    """Segment the training articles among ``lines`` that ``table`` has not counted, and add their terms.

    One run adds one version, which holds the counts and the ids of the lines behind them. It appears at once, so a
    run that breaks off counts nothing. Runs on one table must follow each other.
    """
    articles = IN.clean_corpus(lines, keep=("line_id", "shard", "fetched_at")).where(F.col("shard").startswith("train/"))
    new = articles.select("line_id")
    try:
        partitions.newest(spark, table)
        new = new.join(_stored(spark, table, "lines").select("line_id"), "line_id", "left_anti")
    except FileNotFoundError:
        pass  # the first run counts all lines
    made = partitions.draft(table)
    new.write.parquet(f"{made}/part=lines")
    # Lines that arrive from here on are left to the next run.
    articles = articles.join(spark.read.parquet(f"{made}/part=lines"), "line_id", "left_semi")
    articles = articles.withColumn("month", F.trunc(T.utc_day(F.col("fetched_at")), "month"))
    terms = segment_corpus(articles, dictionary, stopwords, keep=("month",)).select("month", F.explode("removed").alias("term"))
    terms.groupBy("month", "term").agg(F.count("*").alias("term_count")).write.parquet(f"{made}/part=counts")
    partitions.publish(spark, made, table)


def monthly_counts(spark: SparkSession, table: str) -> DataFrame:
    """``month, term, term_count`` over all runs that added to ``table``."""
    partitions.newest(spark, table)
    return _stored(spark, table, "counts").groupBy("month", "term").agg(F.sum("term_count").alias("term_count"))


def vocabulary(spark: SparkSession, table: str, k: int = FT.DEFAULT_VOCAB_SIZE) -> DataFrame:
    """The pruned vocabulary of all counted articles, from the stored counts alone."""
    totals = monthly_counts(spark, table).groupBy("term").agg(F.sum("term_count").alias("term_count"))
    return FT.vocabulary_prune(FT.top_terms(totals, k))


def term_counts_by_month(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Bring the counts at ``table`` up to date with ``news_lines`` and return them; by default a new table is begun."""
    table = table or job_dir(spark, "term_counts", unique=True)
    add_lines(spark, CP.news_lines(spark, folder), CP.dictionary(spark, folder), CP.stopword_list(spark, folder), table)
    return monthly_counts(spark, table)
