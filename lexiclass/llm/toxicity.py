"""Toxicity by a weighted lexicon of word beginnings, matched with Aho-Corasick."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.llm.shingles import near_duplicates
from lexiclass.llm.tokens import small_batches
from lexiclass.session import checkpointed
from lexiclass.sources.tables import read_table

#: Labelled texts the lexicon and its scale are learned from at most; those with the smallest key hash are taken.
TRAINING_ROWS = 30_000
#: Score from which a document counts as toxic.
THRESHOLD = 0.7
#: Shortest and longest word beginning that can become an entry. Shorter words count as a whole.
ENTRY_CHARS = (4, 10)

# Characters written in place of a Latin letter: Cyrillic, Greek, digits and signs.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "і": "i", "ј": "j", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p",
    "с": "c", "т": "t", "у": "y", "х": "x", "ѕ": "s", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v",
    "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "0": "o", "1": "i", "3": "e", "4": "a", "5": "s",
    "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "l": "i", "|": "i",
}


class _Folding(dict):
    """Character table for ``str.translate``: letters to their plain form, the rest to a space."""

    def __missing__(self, code: int) -> str | None:
        char = chr(code)
        base, *marks = unicodedata.normalize("NFD", char)
        if all(map(unicodedata.combining, marks)):  # an accent counts as little in one piece as written apart
            char = base
        if 0xFF01 <= code <= 0xFF5E:  # full-width forms lie at a fixed distance from ASCII
            char = chr(code - 0xFEE0).lower()
        if unicodedata.combining(char) or code in (0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF):  # invisible
            self[code] = None
            return None
        self[code] = found = LOOKALIKES.get(char, char if char.isalpha() else " ")
        return found


_FOLDING = _Folding()


def fold(text: str | None) -> str:
    """The words of a text in lower case, without accents, with look-alike characters undone and one space around each.

    ``l`` and ``i`` fall together, because the digit 1 may stand for either.
    """
    return f" {' '.join((text or '').lower().translate(_FOLDING).split())} "


@dataclass(frozen=True)
class ToxicLexicon:
    """Folded word beginnings with weights, phrases in which they don't count, and the scale of the score."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = ()
    slope: float = 1.0
    bias: float = -4.0

    def matcher(self):
        """A function from a text to its summed weight, normalised by its length."""
        import ahocorasick

        machine = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            machine.add_word(f" {entry}", (len(entry), weight, False))
        for phrase in {fold(p).rstrip() for p in self.exceptions} - {""}:
            machine.add_word(phrase, (len(phrase) - 1, 0.0, True))
        if len(machine):
            machine.make_automaton()

        def strength(text: str | None) -> float:
            folded = fold(text)
            if not len(machine):
                return 0.0
            found = [(end - size + 1, end, weight, safe) for end, (size, weight, safe) in machine.iter(folded)]
            spared = [(start, end) for start, end, _, safe in found if safe]
            best: dict[int, float] = {}
            for start, _end, weight, safe in found:
                if not safe and not any(a <= start <= b for a, b in spared):
                    best[start] = max(weight, best.get(start, 0.0))
            return sum(best.values()) / (1 + math.log1p(folded.count(" ") / 100))

        return strength


def _beginnings(folded: str) -> set[str]:
    low, high = ENTRY_CHARS
    words = set(folded.split())
    return {word[:n] for word in words for n in range(low, min(len(word), high) + 1)} | {f"{w} " for w in words if len(w) < low}


def learn_lexicon(
    labelled: DataFrame, exceptions: tuple[str, ...] = (), least_evidence: float = 10.0, most_entries: int = 20_000
) -> ToxicLexicon:
    """Learn entries, weights and scale from ``text, toxic`` (0 or 1; null labels are left out).

    Spark counts in how many texts of either label each word beginning occurs. An entry is one
    that is found mostly in toxic texts, and in so many that chance can't explain it: its toxic
    texts times the logarithm of their rate over the base rate reach ``least_evidence``. Near
    copies with the same label, which share at least 70 percent of their word pairs, count as one
    text, else chance words of a much-copied toxic text would look telling. ``labelled`` should be
    a bounded sample (see :data:`TRAINING_ROWS`). Without texts of both labels the lexicon is empty.
    """
    labelled = labelled.where(F.col("toxic").isin(0, 1)).select("text", "toxic")
    labelled = checkpointed(labelled.withColumn("doc_id", F.monotonically_increasing_id()))
    copies = near_duplicates(labelled, words=2, percent=70).select("doc_id", "component_id")
    labelled = labelled.join(copies, "doc_id").groupBy("component_id", "toxic").agg(F.min("text").alias("text"))
    labelled = checkpointed(labelled)
    sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if not sizes.get(1) or not sizes.get(0):
        return ToxicLexicon({}, exceptions)
    base = sizes[1] / (sizes[0] + sizes[1])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts, toxic = Counter(), Counter()
        for batch in small_batches(batches):
            for text, label in zip(batch["text"], batch["toxic"], strict=True):
                own = _beginnings(fold(text))
                texts.update(own)
                if label:
                    toxic.update(own)
            if len(texts) > 200_000:
                yield pd.DataFrame([(e, n, toxic[e]) for e, n in texts.items()], columns=["entry", "texts", "toxic"])
                texts, toxic = Counter(), Counter()
        yield pd.DataFrame([(e, n, toxic[e]) for e, n in texts.items()], columns=["entry", "texts", "toxic"])

    rate = F.col("toxic") / F.col("texts")
    evidence = F.col("toxic") * F.log(rate / base)
    counts = labelled.mapInPandas(count, "entry string, texts long, toxic long").groupBy("entry")
    telling = counts.agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")).where(
        (rate > max(0.5, 2 * base)) & (evidence >= least_evidence)
    )
    odds = F.log((F.col("toxic") + 0.5) / (F.col("texts") - F.col("toxic") + 0.5) * (1 - base) / base)
    strongest = telling.orderBy(evidence.desc(), "entry").limit(most_entries)
    weights = {r["entry"]: r["weight"] for r in strongest.select("entry", odds.alias("weight")).collect()}
    lexicon = ToxicLexicon(weights, exceptions)
    scored = labelled.select("toxic", strength(F.col("text"), lexicon).alias("strength")).toPandas()
    slope, bias = _scale(scored["strength"].to_numpy(), scored["toxic"].to_numpy())
    return ToxicLexicon(weights, exceptions, slope, bias)


def _scale(strengths: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and bias of a logistic curve through labelled strengths, by damped Newton steps."""
    x = np.column_stack([strengths, np.ones(len(strengths))])
    w = np.array([1.0, -4.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        ridge = 1e-2 * (w - [1.0, -4.0])
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), x.T @ (p - labels) + ridge)
        w = w - np.clip(step, -1, 1)
    return float(w[0]), float(w[1])


def strength(text: Column, lexicon: ToxicLexicon) -> Column:
    """Summed weight of a text's lexicon entries, normalised by its length."""

    @F.pandas_udf("double")
    def match(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of = lexicon.matcher()
        for texts in batches:
            yield pd.Series([of(t) for t in texts], dtype="float64")

    return match(text)


def toxicity(text: Column, lexicon: ToxicLexicon) -> Column:
    """A score from 0 to 1, higher for texts more likely toxic; null and empty texts get the lexicon's lowest."""
    return 1 / (1 + F.exp(-(strength(text, lexicon) * lexicon.slope + lexicon.bias)))


def bounded_labels(labels: DataFrame, docs: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """``text, toxic`` of at most ``rows`` labelled documents, those with the smallest hash of their id."""
    chosen = labels.where(F.col("toxic").isNotNull()).select("doc_id", "toxic")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "toxic").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a lexicon learned from two thirds of the labels.

    Returns ``doc_id, held_out, score, predicted``; ``held_out`` marks the third of the ids that
    never taught the lexicon, so that its labels can judge the scores.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_table(spark, folder, "labels").where(~held_out)
    score = toxicity(F.col("text"), learn_lexicon(bounded_labels(labels, docs)))
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )
