"""Dictionary jobs: merging dictionaries and segmenting unspaced (Han) text.

1. articles are dealt by their id, once;
2. an article is cut into pieces: maximal Han runs, numbers and non-Han words;
3. every task holds the dictionary and splits the Han runs of its articles with it, so that
   no candidate word is ever a row of its own.

Ties in the best-path mode are resolved exactly: lowest total cost, then fewest tokens,
then the token array that is smallest element by element. The programme runs backwards
over start positions, so the last rule reduces to "shorter first word wins".
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiclass.functions import text as T
from lexiclass.operators.splitting import split_pieces, word_levels

CORE_SOURCE = "core"
DEFAULT_CUSTOM_TAG = "nz"
UNKNOWN_TAG = "x"
UNKNOWN_CHAR_FREQ = 0.5
COST_SCALE = 1e6

_LONG_MAX = 9223372036854775807


def trimmed(word: Column) -> Column:
    """``word`` without Unicode white space at its ends."""
    return F.regexp_replace(word, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")


def merge_lexicon(core: DataFrame, custom: DataFrame | None = None) -> DataFrame:
    """One row per word: ``word, freq, tag, source``.

    A custom line beats the core entry; among custom lines the lowest ``dict_priority``
    wins, then (within a dictionary) the smallest tag and the largest frequency, nulls
    last. A custom line's tag is its own, else its dictionary's default, else 'nz'; its
    frequency falls back to the core frequency, then to 1. Custom words are trimmed of
    Unicode white space and empty words are skipped.
    """
    core_rows = core.select(
        "word",
        F.col("freq").cast("bigint").alias("freq"),
        "tag",
        F.lit(CORE_SOURCE).alias("source"),
        F.lit(True).alias("is_core"),
        F.struct(
            F.lit(1).alias("custom_last"),
            F.lit(0).alias("priority"),
            F.lit("").alias("dict_name"),
            F.lit("").alias("tag"),
            F.lit(0).cast("bigint").alias("freq_rank"),
        ).alias("rank_key"),
    )
    if custom is None:
        candidates = core_rows
    else:
        word = trimmed(F.col("word"))
        tag = F.coalesce(F.col("tag"), F.col("default_tag"), F.lit(DEFAULT_CUSTOM_TAG))
        custom_rows = (
            custom.select(
                word.alias("word"),
                F.col("freq").cast("bigint").alias("freq"),
                tag.alias("tag"),
                F.col("dict_name").alias("source"),
                F.col("dict_priority").cast("int").alias("priority"),
            )
            .where(F.length("word") > 0)
            .select(
                "word",
                "freq",
                "tag",
                "source",
                F.lit(False).alias("is_core"),
                F.struct(
                    F.lit(0).alias("custom_last"),
                    F.col("priority"),
                    F.col("source").alias("dict_name"),
                    F.col("tag"),
                    F.coalesce(-F.col("freq"), F.lit(_LONG_MAX)).alias("freq_rank"),
                ).alias("rank_key"),
            )
        )
        candidates = core_rows.unionByName(custom_rows)
    merged = candidates.groupBy("word").agg(
        F.min_by(F.struct("freq", "tag", "source"), "rank_key").alias("win"),
        F.max(F.when(F.col("is_core"), F.col("freq"))).alias("core_freq"),
    )
    return merged.select(
        "word",
        F.coalesce(F.col("win.freq"), F.col("core_freq"), F.lit(1).cast("bigint")).alias("freq"),
        F.col("win.tag").alias("tag"),
        F.col("win.source").alias("source"),
    )


@dataclass(frozen=True)
class DictionaryStats:
    """Scalars of a dictionary that the segmentation costs need."""

    total_freq: float
    max_word_length: int
    unknown_cost: int
    size_bytes: int


# A dictionary of at most so many bytes is held by every Python worker, in about eight times as much memory.
# Of a larger one, each article gets only the words that occur in it, by a join.
HELD_BYTES = 16 * 1024 * 1024


def _size_bytes() -> Column:
    return F.sum(F.octet_length("word") + 32)


def dictionary_stats(dictionary: DataFrame) -> DictionaryStats:
    """Total frequency, longest word and the cost of an unknown character (one small job)."""
    row = dictionary.agg(
        F.sum(F.col("freq").cast("double")).alias("total"),
        F.max(F.length("word")).alias("max_len"),
        _size_bytes().alias("bytes"),
    ).first()
    total = float(row["total"] or 0.0)
    if total <= 0:
        raise ValueError("the dictionary is empty or has no positive frequency")
    unknown = _cost_expr(F.lit(UNKNOWN_CHAR_FREQ), F.lit(total))
    unknown_cost = dictionary.sparkSession.range(1).select(unknown.alias("c")).first()["c"]
    return DictionaryStats(total, max(1, int(row["max_len"] or 1)), int(unknown_cost), int(row["bytes"]))


def _cost_expr(freq, total):
    return F.round(F.lit(-COST_SCALE) * F.log(freq.cast("double") / total)).cast("bigint")


def word_costs(dictionary: DataFrame, stats: DictionaryStats) -> DataFrame:
    """``word, cost`` with cost = round(-1e6 * ln(freq / total frequency))."""
    return dictionary.select("word", _cost_expr(F.col("freq"), F.lit(stats.total_freq)).alias("cost"))


def _spans(text, shortest: int, longest):
    """Array of the spans of ``shortest`` to ``longest`` characters of a text."""

    def of_start(s):
        most = F.least(longest, F.length(text) - s)
        lengths = F.when(most >= shortest, F.sequence(F.lit(shortest), most)).otherwise(F.array().cast("array<int>"))
        return F.transform(lengths, lambda n: F.substring(text, s + 1, n))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.length(text) - 1), of_start))


def with_beginnings(entries) -> dict:
    """``(word, value)`` pairs as a dictionary that also holds each word's beginnings, with None unless they are words.

    A search for words from a given place on can stop at the first span that is not in it.
    """
    known = {word: value for word, value in entries if word}
    for word in list(known):
        for n in range(len(word) - 1, 0, -1):
            if word[:n] in known:
                break  # what that one begins with is there or follows
            known[word[:n]] = None
    return known


def _for_each(work):
    """``work(strings, known)``, which makes a row's tokens of its strings, for a whole batch of rows."""

    def of_batch(rows: pa.Array, known: dict) -> pa.Array:
        strings = rows.flatten().to_numpy(zero_copy_only=False).tolist()
        ends = np.cumsum(pc.list_value_length(rows).fill_null(0).to_numpy()).tolist()
        return pa.array([work(strings[a:b], known) for a, b in zip([0, *ends], ends)], pa.list_(pa.string()))

    return of_batch


def _look_up(
    rows: DataFrame, id_col: str, parts_col: str, words: DataFrame, size_bytes: int, spans, work, out_col: str, table=with_beginnings
) -> DataFrame:
    """``rows`` with ``parts_col`` replaced by ``out_col``: the tokens that ``work(parts, known)`` makes of a batch's arrays of strings.

    ``known`` holds dictionary ``words`` (a word and a value each) as ``table`` gives them: all of
    them, or for a large dictionary those among the batch's ``spans``, an array of strings for each row.
    """
    if size_bytes <= HELD_BYTES:
        held = rows.sparkSession.sparkContext.broadcast(table(map(tuple, words.collect())))

        @F.arrow_udf("array<string>")
        def of_all(parts: pa.Array) -> pa.Array:
            return work(parts, held.value)

        return rows.withColumn(out_col, of_all.asNondeterministic()(parts_col)).select(*[c for c in rows.columns if c != parts_col], out_col)

    @F.arrow_udf("array<string>")
    def of_own(parts: pa.Array, own: pa.Array) -> pa.Array:
        return work(parts, table(tuple(e.values()) for e in own.flatten().to_pylist()))

    word, value = words.columns
    looked = rows.select(F.col(id_col).alias("_id"), F.explode(F.array_distinct(spans)).alias("_span"))
    found = looked.join(words, F.col("_span") == F.col(word)).groupBy("_id").agg(F.collect_list(F.struct(word, value)).alias("_own"))
    joined = rows.join(found, F.col(id_col).eqNullSafe(F.col("_id")), "left").withColumn("_out", of_own.asNondeterministic()(parts_col, "_own"))
    return joined.select(*[c for c in rows.columns if c != parts_col], F.col("_out").alias(out_col))


# Ways to split a run: by the words of least total cost, or from left to right, always by the longest word that follows.
SEGMENT_MODES = ("best_path", "longest_match")

# An article's tokens take long for their bytes, so the number of tasks follows the cores, not the size of the table.
TASKS_PER_CORE = 3


def segment(
    articles: DataFrame,
    dictionary: DataFrame,
    mode: str = "best_path",
    id_col: str = "line_id",
    content_col: str = "content",
    out_col: str = "tokens",
    stats: DictionaryStats | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """``id, keep..., tokens`` for every article: Han runs segmented, numbers and words kept whole.

    ``id_col`` must be unique; an article yields exactly one row. ``keep`` names columns
    that come along. Articles are dealt by their id once, so that no text is ever a shuffle key,
    and each is segmented where it lies.
    """
    if mode not in SEGMENT_MODES:
        raise ValueError(f"unknown segmentation mode {mode!r}; expected one of {sorted(SEGMENT_MODES)}")
    stats = stats or dictionary_stats(dictionary)
    greedy, unknown_cost = mode == "longest_match", stats.unknown_cost

    def tokens(pieces: pa.Array, levels: list) -> pa.Array:
        return split_pieces(pieces, levels, unknown_cost, greedy)

    tasks = TASKS_PER_CORE * articles.sparkSession.sparkContext.defaultParallelism
    rows = articles.select(id_col, *keep, content_col).repartition(tasks, F.col(id_col))
    # Only Han runs are split; a space marks the numbers and words, which are tokens as they stand.
    marked = F.transform(
        T.regex_tokens(F.col(content_col), T.PIECE_PATTERN),
        lambda piece: F.when(piece.rlike(T.HAN_RUN_PATTERN), piece).otherwise(F.concat(F.lit(" "), piece)),
    )
    rows = rows.select(id_col, *keep, marked.alias("_pieces"))
    spans = F.flatten(F.transform("_pieces", lambda piece: _spans(piece, 1, F.lit(stats.max_word_length))))
    costs = word_costs(dictionary, stats)
    return _look_up(rows, id_col, "_pieces", costs, stats.size_bytes, spans, tokens, out_col, lambda words: word_levels(with_beginnings(words)))


def with_inner_words(tokens: list[str], known: dict) -> list[str]:
    """Each token followed by the known words of 2+ characters strictly inside it, by start, then length."""
    found = []
    for token in tokens:
        found.append(token)
        for start in range(len(token) - 1 if len(token) > 2 else 0):
            for end in range(start + 1, len(token) + 1):
                word = token[start:end]
                if word not in known:
                    break
                if 1 < len(word) < len(token) and known[word] is not None:
                    found.append(word)
    return found


def segment_index(
    tokens: DataFrame,
    dictionary: DataFrame,
    id_col: str = "line_id",
    tokens_col: str = "tokens",
    stats: DictionaryStats | None = None,
) -> DataFrame:
    """Index-mode tokens: each token followed by the dictionary words of 2+ characters strictly inside it.

    Sub-words are listed once per occurrence, ordered by start position, then length.
    """
    stats = stats or dictionary_stats(dictionary)
    rows = tokens.select(id_col, F.col(tokens_col).alias("_tokens"))
    spans = F.flatten(F.transform("_tokens", lambda token: _spans(token, 2, F.lit(stats.max_word_length))))
    words = dictionary.select("word", F.lit(True).alias("is_word"))
    return _look_up(rows, id_col, "_tokens", words, stats.size_bytes, spans, _for_each(with_inner_words), tokens_col)


def pos_tag(tokens: DataFrame, dictionary: DataFrame, id_col: str = "line_id", tokens_col: str = "tokens") -> DataFrame:
    """One row per token occurrence: ``id, pos, word, tag`` ('x' when not in the dictionary)."""
    tags = dictionary.select(F.col("word").alias("_w"), F.col("tag").alias("_t"))
    exploded = tokens.select(id_col, F.posexplode(tokens_col).alias("pos", "word"))
    joined = exploded.join(tags, exploded["word"] == tags["_w"], "left")
    return joined.select(
        id_col, F.col("pos").cast("int").alias("pos"), "word", F.coalesce(F.col("_t"), F.lit(UNKNOWN_TAG)).alias("tag")
    )


def append_pos(
    tokens: DataFrame,
    dictionary: DataFrame,
    id_col: str = "line_id",
    tokens_col: str = "tokens",
    sep: str = "/",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """``id, keep..., tokens`` with each token written as ``word/tag``, in position order."""

    def tagged(words: list[str], tags: dict) -> list[str]:
        found = [(word, tags.get(word)) for word in words]
        return [f"{word}{sep}{UNKNOWN_TAG if tag is None else tag}" for word, tag in found]

    rows = tokens.select(id_col, *keep, F.col(tokens_col).alias("_tokens"))
    tags = dictionary.select("word", "tag")
    size_bytes = dictionary.agg(_size_bytes()).first()[0] or 0
    return _look_up(rows, id_col, "_tokens", tags, size_bytes, F.col("_tokens"), _for_each(tagged), tokens_col)
