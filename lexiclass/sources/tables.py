"""Reading the crawl, dictionary and score tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

NEWS_LINES = "news_lines"
SCORE_LOG = "score_log"
LEXICON = "lexicon"
CUSTOM_WORDS = "custom_words"
STOPWORDS = "stopwords"
RUN_SETTINGS = "run_settings"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` as a DataFrame."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
