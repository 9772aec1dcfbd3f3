"""Turning raw crawled lines into labelled articles.

A raw line holds ``category ï title ï time ï content``. These jobs are plain
projections and filters, so every step fuses into the parquet scan's stage; no
step shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiclass.functions import text as T

MALFORMED = "malformed"
UNLABELLED = "unlabelled"
OK = "ok"


def computed_once(df: DataFrame, expr, name: str) -> DataFrame:
    """Add ``expr`` as column ``name``, evaluated once per row.

    Catalyst inlines a projected expression into every filter and projection that uses
    it, so an expensive expression used by several predicates (the split line, the
    category leaf) would be evaluated once per use. A one-element ``explode`` is a
    generator, which predicates cannot be pushed through, so the value is computed
    once and later steps read the column.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def with_fields(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``_fields`` (the split line) and ``field_count``."""
    return computed_once(lines, T.fields(F.col(value_col)), "_fields").withColumn(
        "field_count", F.size("_fields").cast("int")
    )


def drop_malformed(lines: DataFrame, value_col: str = "value", min_fields: int = 4) -> DataFrame:
    """Lines with at least ``min_fields`` fields, with their field count."""
    return with_fields(lines, value_col).where(F.col("field_count") >= min_fields).drop("_fields")


def parse_records(lines: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Category, title, time and content of every line with at least four fields.

    Fields are taken verbatim; extra fields are ignored, so a delimiter inside the
    content cuts it.
    """
    parsed = with_fields(lines, value_col).where(F.col("field_count") >= 4)
    return parsed.select(
        *[F.col(c) for c in keep],
        T.field(F.col("_fields"), 0).alias("category"),
        T.field(F.col("_fields"), 1).alias("title"),
        T.field(F.col("_fields"), 2).alias("time"),
        T.field(F.col("_fields"), 3).alias("content"),
    )


def leaf_category(parsed: DataFrame) -> DataFrame:
    """Parsed lines with the leaf of their category path; lines without a leaf are dropped."""
    return computed_once(parsed, T.leaf(F.col("category")), "leaf").where(F.col("leaf").isNotNull())


def rule_labels(with_leaf: DataFrame, rules=T.DEFAULT_LABEL_RULES, fallback: str = T.FALLBACK_LABEL) -> DataFrame:
    """Add the keyword-rule label of each leaf (``fallback`` when no keyword matches)."""
    return with_leaf.withColumn("label", T.rule_label(F.col("leaf"), rules, fallback))


def drop_unlabelled(labelled: DataFrame, fallback: str = T.FALLBACK_LABEL) -> DataFrame:
    """Rows whose label is not the fallback label."""
    return labelled.where(F.col("label") != F.lit(fallback))


def clean_corpus(
    lines: DataFrame,
    value_col: str = "value",
    keep: tuple[str, ...] = ("line_id",),
    rules=T.DEFAULT_LABEL_RULES,
    fallback: str = T.FALLBACK_LABEL,
) -> DataFrame:
    """Labelled articles: ``keep`` columns plus label, title, time and content.

    One row per kept line; equal lines stay separate rows.
    """
    parsed = parse_records(lines, value_col, keep)
    labelled = drop_unlabelled(rule_labels(leaf_category(parsed), rules, fallback), fallback)
    return labelled.select(*[F.col(c) for c in keep], "label", "title", "time", "content")


def line_status(
    lines: DataFrame,
    value_col: str = "value",
    rules=T.DEFAULT_LABEL_RULES,
    fallback: str = T.FALLBACK_LABEL,
) -> DataFrame:
    """Every line with ``status`` (ok / malformed / unlabelled), label and parsed fields.

    One output row per input row: lines are judged one by one, with no filter, so the
    split into articles and quarantine is a pair of projections of this frame.
    """
    f = with_fields(lines, value_col)
    f = computed_once(f, T.leaf(T.field(F.col("_fields"), 0)), "_leaf")
    f = computed_once(f, T.rule_label(F.col("_leaf"), rules, fallback), "_label")
    label = F.col("_label")
    well_formed = (F.col("field_count") >= 4) & F.col("_leaf").isNotNull()
    status = (
        F.when(~well_formed, F.lit(MALFORMED))
        .when(label == F.lit(fallback), F.lit(UNLABELLED))
        .otherwise(F.lit(OK))
    )
    return (
        f.withColumn("status", status)
        .withColumn("label", F.when(F.col("status") == OK, label))
        .withColumn("title", F.when(F.col("status") == OK, T.field(F.col("_fields"), 1)))
        .withColumn("time", F.when(F.col("status") == OK, T.field(F.col("_fields"), 2)))
        .withColumn("content", F.when(F.col("status") == OK, T.field(F.col("_fields"), 3)))
        .drop("_fields", "_leaf", "_label")
    )


def hash_split(articles: DataFrame, content_col: str = "content", train_buckets: int = 7) -> DataFrame:
    """Add ``split``: 'train' or 'test' by a hash of the content, so exact copies agree."""
    return articles.withColumn("split", T.hash_split(F.col(content_col), train_buckets))


def with_side(articles: DataFrame, shard_col: str = "shard") -> DataFrame:
    """Add ``side``, the directory of the line's source file ('train' or 'test')."""
    return articles.withColumn("side", T.shard_side(F.col(shard_col)))
