"""Column expressions shared by the ingest, token and feature jobs.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so the expressions stay inside the JVM and Catalyst can push,
prune and fold them like any other projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field delimiter of a raw news line (U+00EF, LATIN SMALL LETTER I WITH DIAERESIS).
FIELD_DELIMITER = "ï"

# Separator of the breadcrumb in the category field.
CATEGORY_SEPARATOR = "|"

# Keyword rules of the topic labeller: the first keyword (in this order) that the
# category leaf contains gives the label; a leaf with none of them gets FALLBACK_LABEL.
DEFAULT_LABEL_RULES = (
    ("文化", "文化"),
    ("财经", "财经"),
    ("军事", "军事"),
    ("体育", "体育"),
)
FALLBACK_LABEL = "其他"

# Number-or-word token pattern used when no dictionary is given: ASCII numbers with an
# optional decimal part and an optional "/denominator", or a run of Unicode letters.
TOKEN_PATTERN = r"[0-9]+(?:\.[0-9]+)?(?:/[0-9]+)?|\p{L}+"

# Pieces of a text that dictionary segmentation works on: a maximal run of Han
# characters (segmented against the dictionary), or, in the text between such runs,
# a number or a run of non-Han letters (kept whole, as TOKEN_PATTERN would).
PIECE_PATTERN = r"\p{IsHan}+|[0-9]+(?:\.[0-9]+)?(?:/[0-9]+)?|[\p{L}&&[^\p{IsHan}]]+"
HAN_RUN_PATTERN = r"^\p{IsHan}"

# Whole-token tests of the optional token filters.
NUMBER_TOKEN_PATTERN = r"\A[0-9]+(?:\.[0-9]+)?(?:/[0-9]+)?\z"
ENGLISH_TOKEN_PATTERN = r"\A[A-Za-z]+\z"
DIGITS_ONLY_PATTERN = r"\A[0-9]+\z"

# ASCII white space that separates words in the plain word count.
ASCII_WHITESPACE_PATTERN = "[ \t\n\u000b\f\r]+"


def fields(value: Column) -> Column:
    """Split a raw line at every delimiter after dropping trailing empty fields.

    An empty line gives one empty field, inner and leading empty fields stay.
    """
    stripped = F.regexp_replace(value, FIELD_DELIMITER + r"+\z", "")
    return F.split(stripped, FIELD_DELIMITER, -1)


def field(fields_col: Column, index: int) -> Column:
    """The 0-based field of a split line, null when the line is shorter."""
    return F.get(fields_col, index)


def leaf(category: Column) -> Column:
    """Last element of a category path, ignoring trailing separators.

    An empty category gives an empty leaf; a category made only of separators has no
    leaf (null).
    """
    stripped = F.regexp_replace(category, r"\|+\z", "")
    return (
        F.when(category.isNull(), F.lit(None))
        .when((F.length(category) > 0) & (F.length(stripped) == 0), F.lit(None))
        .otherwise(F.substring_index(stripped, CATEGORY_SEPARATOR, -1))
    )


def rule_label(leaf_col: Column, rules=DEFAULT_LABEL_RULES, fallback: str = FALLBACK_LABEL) -> Column:
    """Label given by the first rule whose keyword the leaf contains (rule order wins)."""
    expr = None
    for keyword, label in rules:
        cond = leaf_col.contains(keyword)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(fallback)) if expr is not None else F.lit(fallback)


def shard_side(shard: Column) -> Column:
    """Directory of a shard path: 'train' or 'test' for the crawl layout."""
    return F.substring_index(shard, "/", 1)


def content_md5(content: Column) -> Column:
    """Lower-case hexadecimal MD5 of the UTF-8 bytes of a string."""
    return F.md5(content)


def hash_bucket(content: Column, buckets: int) -> Column:
    """First 8 hex digits of the content MD5, read as an unsigned number, modulo ``buckets``."""
    return F.conv(F.substring(F.md5(content), 1, 8), 16, 10).cast("bigint") % buckets


def hash_split(content: Column, train_buckets: int = 7) -> Column:
    """'train' for buckets below ``train_buckets`` of ten, else 'test'."""
    return F.when(hash_bucket(content, 10) < train_buckets, F.lit("train")).otherwise(F.lit("test"))


def regex_tokens(text: Column, pattern: str = TOKEN_PATTERN) -> Column:
    """Left-to-right, non-overlapping matches of ``pattern``; empty array for no match."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(pattern), 0), F.array().cast("array<string>"))


def utc_day(time: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int"))
