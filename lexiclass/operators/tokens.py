"""Token arrays: regex tokenising, token filters, stop words and word counts.

All filters are higher-order array expressions evaluated in the JVM in the same
stage as the projection that produced the array; none of them shuffles.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiclass.functions import text as T


def tokenize(articles: DataFrame, content_col: str = "content", out_col: str = "tokens", pattern: str = T.TOKEN_PATTERN) -> DataFrame:
    """Add the ordered array of number and letter-run tokens of ``content_col``."""
    return articles.withColumn(out_col, T.regex_tokens(F.col(content_col), pattern))


def drop_number_tokens(df: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Remove whole-token ASCII numbers such as 203, 2.23 and 2/12."""
    return df.withColumn(tokens_col, F.filter(tokens_col, lambda t: ~t.rlike(T.NUMBER_TOKEN_PATTERN)))


def drop_english_tokens(df: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Remove tokens made only of ASCII letters."""
    return df.withColumn(tokens_col, F.filter(tokens_col, lambda t: ~t.rlike(T.ENGLISH_TOKEN_PATTERN)))


def min_token_length(df: DataFrame, n: int, tokens_col: str = "tokens") -> DataFrame:
    """Keep tokens of at least ``n`` code points (``n`` <= 1 keeps everything)."""
    if n <= 1:
        return df
    return df.withColumn(tokens_col, F.filter(tokens_col, lambda t: F.length(t) >= n))


def min_token_count(df: DataFrame, n: int, tokens_col: str = "tokens") -> DataFrame:
    """Drop rows whose token array has fewer than ``n`` elements."""
    return df.where(F.size(tokens_col) >= n)


def filter_tokens(
    df: DataFrame,
    tokens_col: str = "tokens",
    del_num: bool = False,
    del_en: bool = False,
    min_len: int = 1,
) -> DataFrame:
    """Apply the enabled token filters in their fixed order: numbers, Latin words, length.

    Disabled filters are left out of the plan instead of being tested per token.
    """
    if del_num:
        df = drop_number_tokens(df, tokens_col)
    if del_en:
        df = drop_english_tokens(df, tokens_col)
    return min_token_length(df, min_len, tokens_col)


def stopword_entries(stopwords: DataFrame, word_col: str = "word") -> DataFrame:
    """Distinct stop-list entries exactly as stored (no trimming or case folding)."""
    return stopwords.select(F.col(word_col).alias("word")).where(F.col("word").isNotNull()).distinct()


def collect_stopwords(stopwords: DataFrame, word_col: str = "word") -> list[str]:
    """The stop list as a Python list, for the remover stage, which holds it whole."""
    return sorted(r["word"] for r in stopword_entries(stopwords, word_col).collect())


def stopword_remover(words: list[str] | None, input_col: str = "tokens", output_col: str = "removed") -> StopWordsRemover:
    """Case-insensitive remover that keeps order and repeats.

    ``words=None`` uses the platform's default English list.
    """
    remover = StopWordsRemover(inputCol=input_col, outputCol=output_col, caseSensitive=False, locale="en_US")
    if words is not None:
        remover.setStopWords(list(words))
    return remover


def remove_stopwords(df: DataFrame, words: list[str] | None, input_col: str = "tokens", output_col: str = "removed") -> DataFrame:
    """Add ``output_col``: ``input_col`` minus the stop words, ignoring case."""
    return stopword_remover(words, input_col, output_col).transform(df)


def word_count(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """``word, count`` over ASCII-white-space separated pieces; empty pieces are dropped.

    Counting is a partial (map-side) plus final hash aggregate, so a hot word is
    combined inside each task before the shuffle.
    """
    words = lines.select(F.explode(F.split(F.col(value_col), T.ASCII_WHITESPACE_PATTERN)).alias("word"))
    return words.where(F.length("word") > 0).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_by_count(counts: DataFrame, k: int, key_col: str, count_col: str = "count", rank_col: str = "rank") -> DataFrame:
    """The ``k`` rows with the highest count, ties by key ascending, ranked from 1.

    ``orderBy(...).limit(k)`` plans as a top-k (TakeOrderedAndProject): each task keeps
    only its own best ``k`` rows, so at most ``k`` rows per task reach the final merge.
    """
    order = [F.col(count_col).desc(), F.col(key_col).asc()]
    top = counts.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
