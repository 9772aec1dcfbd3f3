"""Language identification by mixtures: which languages a text holds, and how much of each."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.sources.tables import read_table

#: Letter triples are hashed into this many cells; bounds the model at one row of cells per language.
CELLS = 1 << 15
UNDETERMINED = "und"

_LETTERS: list[np.ndarray] = []


def cells_of(text: str | None) -> np.ndarray:
    """The cell of each letter triple; runs of anything but letters count as one space. Empty without letters."""
    if not _LETTERS:
        _LETTERS.append(np.array([chr(c).isalpha() for c in range(0x110000)]))
    codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "replace"), "<u4")
    letter = _LETTERS[0][codes]
    if not letter.any():
        return np.zeros(0, np.int64)
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[0] = True
    codes = np.where(letter, codes, 32)[keep].astype(np.uint64)
    mixed = (codes[:-2] * np.uint64(0x9E3779B1) + codes[1:-1]) * np.uint64(0x85EBCA77) + codes[2:]
    mixed = mixed * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - 15)).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """For each language, the probability of every cell."""

    languages: tuple[str, ...]
    cells: np.ndarray

    def mixture(self, text: str | None, penalty: float = 3.0) -> dict[str, float]:
        """The languages of a text with their shares, which sum to 1; empty for a text without letters.

        Expectation-maximisation fits the shares of all languages to the text's letter triples.
        The languages are then tried as nested sets, largest share first, and the set with the
        best likelihood less ``penalty`` times the logarithm of the text's length per language stays.
        """
        found = cells_of(text)
        if not len(found) or not self.languages:
            return {}
        cells, counts = np.unique(found, return_counts=True)
        likely, total = self.cells[:, cells], counts.sum()

        def fit(rows: np.ndarray, rounds: int) -> tuple[np.ndarray, float]:
            shares = np.full(len(rows), 1 / len(rows))
            for _ in range(rounds if len(rows) > 1 else 0):
                joint = shares[:, None] * rows
                shares = (joint / joint.sum(0)) @ counts / total
            return shares, float(counts @ np.log(shares @ rows))

        order = np.argsort(-fit(likely, 12)[0], kind="stable")
        best, chosen = -np.inf, {}
        for size in range(1, len(order) + 1):
            shares, fitness = fit(likely[order[:size]], 12)
            value = fitness - penalty * size * np.log(total + 1)
            if value <= best:
                break
            best = value
            chosen = {self.languages[i]: float(s) for i, s in zip(order, shares, strict=False)}
        return chosen


def learn_languages(docs: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Count the letter triples of every text of ``docs`` by its ``lang``; rows without one are left out.

    Each task adds up its own texts, Spark sums the tasks, and the driver gets one count per
    language and cell.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                sums.setdefault(lang, np.zeros(CELLS, np.int64))
                sums[lang] += np.bincount(cells_of(text), minlength=CELLS)
        for lang, total in sums.items():
            cell = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "cell": cell, "n": total[cell]})

    labelled = docs.where(F.col("lang").isNotNull()).select("lang", "text")
    counts = labelled.mapInPandas(count, "lang string, cell int, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n"))
    table = counts.toPandas()
    languages = tuple(sorted(table["lang"].unique()))
    cells = np.full((len(languages), CELLS), smoothing)
    places = table["lang"].map({lang: i for i, lang in enumerate(languages)})
    cells[places.to_numpy(np.int64), table["cell"].to_numpy(np.int64)] += table["n"].to_numpy(np.float64)
    return LanguageModel(languages, cells / cells.sum(1, keepdims=True))


def identify(text: Column, model: LanguageModel) -> Column:
    """A struct of a text's ``languages``, its main one as ``lang_pred`` and that one's share as ``score``.

    Null texts and those without a letter are ``und`` with score 0.
    """

    @F.pandas_udf("lang_pred string, score double, languages map<string,double>")
    def infer(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [model.mixture(t) for t in texts]
            main = [max(f, key=f.get, default=UNDETERMINED) for f in found]
            yield pd.DataFrame(
                {
                    "lang_pred": main,
                    "score": [min(f.get(m, 0.0), 1.0) for f, m in zip(found, main, strict=True)],
                    "languages": found,
                }
            )

    return infer(text)


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the languages of every document with a model learned from four fifths of them.

    Returns ``doc_id, held_out, lang_pred, score, languages``; ``held_out`` marks the fifth of the
    ids that taught the model nothing.
    """
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = learn_languages(docs.where(~held_out).select("text", "lang"))
    found = docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score", "found.languages")
