"""Label dictionary, vocabulary and count vectors.

The vocabulary is chosen with a DataFrame aggregate and a total order (count
descending, then term ascending), so it does not depend on how the corpus is
partitioned. Only bounded results reach the driver: the labels and the K terms.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel, IndexToString, StringIndexerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiclass.functions import text as T

DEFAULT_VOCAB_SIZE = 10000


def label_index_fit(articles: DataFrame, label_col: str = "label") -> DataFrame:
    """``label, label_index, label_count``: labels ranked by count descending, ties by label."""
    counts = articles.groupBy(label_col).agg(F.count(F.lit(1)).alias("label_count"))
    order = Window.orderBy(F.col("label_count").desc(), F.col(label_col).asc())
    return counts.select(
        F.col(label_col).alias("label"),
        (F.row_number().over(order) - 1).cast("double").alias("label_index"),
        "label_count",
    )


def labels_in_order(mapping: DataFrame) -> list[str]:
    """Labels of a ``label_index_fit`` mapping, by index; the indexer stage holds them whole."""
    return [r["label"] for r in mapping.orderBy("label_index").collect()]


def label_indexer(labels: list[str], input_col: str = "label", output_col: str = "label_index") -> StringIndexerModel:
    """A fitted indexer for ``labels`` in that order; an unseen label raises an error."""
    return StringIndexerModel.from_labels(labels, inputCol=input_col, outputCol=output_col, handleInvalid="error")


def label_decoder(labels: list[str], input_col: str = "prediction", output_col: str = "predicted_label") -> IndexToString:
    """Maps a predicted index back to its label."""
    return IndexToString(inputCol=input_col, outputCol=output_col, labels=labels)


def term_counts(docs: DataFrame, removed_col: str = "removed") -> DataFrame:
    """``term, term_count``: total occurrences of each term (not document frequency)."""
    return (
        docs.select(F.explode(removed_col).alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("term_count"))
    )


def vocabulary_top_k(docs: DataFrame, k: int = DEFAULT_VOCAB_SIZE, removed_col: str = "removed") -> DataFrame:
    """``term_index, term, term_count`` of the ``k`` most frequent terms."""
    return top_terms(term_counts(docs, removed_col), k)


def top_terms(counts: DataFrame, k: int = DEFAULT_VOCAB_SIZE) -> DataFrame:
    """The ``k`` terms with the highest ``term_count``, ties in the order of the terms, numbered as ``term_index``.

    Planned as a top-k, so no task holds more than ``k`` candidate rows at the end.
    """
    order = [F.col("term_count").desc(), F.col("term").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        (F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("term_index"), "term", "term_count"
    )


def telling_term(term_col: str = "term"):
    """Whether a term may stay in a vocabulary: longer than one character and not all digits."""
    return (F.length(term_col) != 1) & ~F.col(term_col).rlike(T.DIGITS_ONLY_PATTERN)


def vocabulary_prune(top_k: DataFrame) -> DataFrame:
    """Drop one-character and all-digit terms and renumber the rest in the same order."""
    kept = top_k.where(telling_term())
    order = Window.orderBy("term_index")
    return kept.select((F.row_number().over(order) - 1).cast("int").alias("term_index"), "term", "term_count")


def vocabulary_terms(vocabulary: DataFrame, limit: int | None = None) -> list[str]:
    """Terms of a vocabulary frame in index order (at most K rows reach the driver)."""
    q = vocabulary.orderBy("term_index")
    if limit is not None:
        q = q.limit(limit + 1)
    rows = q.collect()
    if limit is not None and len(rows) > limit:
        raise ValueError(f"vocabulary has more than {limit} terms")
    terms = [r["term"] for r in rows]
    if not terms:
        raise ValueError("the pruned vocabulary is empty: no term is longer than one character and non-numeric")
    return terms


def vectorizer(terms: list[str], input_col: str = "removed", output_col: str = "features") -> CountVectorizerModel:
    """Raw term-count vectors over a fixed vocabulary; unknown terms are ignored."""
    if not terms:
        raise ValueError("cannot build count vectors over an empty vocabulary")
    return CountVectorizerModel.from_vocabulary(terms, inputCol=input_col, outputCol=output_col)


def sparse_rows(df: DataFrame, id_cols: list[str], features_col: str = "features") -> DataFrame:
    """One row per non-zero vector entry: ``id_cols..., term_index, term_count``."""
    raw = F.unwrap_udt(F.col(features_col))
    entries = F.arrays_zip(raw["indices"].alias("i"), raw["values"].alias("v"))
    exploded = df.select(*id_cols, F.explode(entries).alias("_e"))
    return exploded.select(
        *id_cols,
        F.col("_e.i").cast("int").alias("term_index"),
        F.col("_e.v").cast("bigint").alias("term_count"),
    )
