"""Mixing by soft membership: document rates that bring domain totals to their targets."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.session import job_dir
from lexiclass.sources.tables import read_table

#: Labelled texts the domain classifier is fitted on at most; those with the smallest key hash are taken.
TRAINING_ROWS = 20_000
#: Share of the corpus's words that texts of low quality may have.
LOW_QUALITY_SHARE = 0.05

_CLASSES = [string.ascii_lowercase, string.ascii_uppercase, string.digits, " ", "\n", *string.punctuation]


def text_traits(text: str | None) -> tuple[int, np.ndarray]:
    """The number of words in a text, and how it is written: shares of character classes, repetition, lengths."""
    data = (text or "").encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    shares = [counts[list(c.encode())].sum() / max(len(data), 1) for c in _CLASSES]
    words = data.split()
    longest = max(map(len, words), default=0)
    variety = len(set(words)) / max(len(words), 1)
    mean = len(data) / max(len(words), 1)
    return len(words), np.array([*np.sqrt(shares), variety, np.log1p(len(words)), np.log1p(longest), np.log1p(mean)])


def domain_classifier(labelled: DataFrame) -> tuple[list, np.ndarray, np.ndarray]:
    """Domains, weights and intercepts of a logistic regression on ``text, domain``.

    Rows without a domain are left out. With a single domain every text belongs to it.
    """

    @F.pandas_udf("array<double>")
    def traits(texts: pd.Series) -> pd.Series:
        return pd.Series([text_traits(t)[1] for t in texts])

    labelled = labelled.where(F.col("domain").isNotNull())
    domains = sorted(r[0] for r in labelled.select("domain").distinct().collect())
    width = len(text_traits("")[1])
    if len(domains) < 2:
        return domains, np.zeros((len(domains), width)), np.zeros(len(domains))
    index = F.array_position(F.array(*[F.lit(d) for d in domains]), F.col("domain")).cast("double") - 1
    rows = labelled.select(index.alias("label"), array_to_vector(traits("text")).alias("features"))
    model = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=60).fit(rows)
    return domains, model.coefficientMatrix.toArray(), np.array(model.interceptVector.toArray())


def memberships(docs: DataFrame, weights: np.ndarray, intercepts: np.ndarray) -> DataFrame:
    """``doc_id, tokens, posteriors``: the words of each text and the probability of each domain."""

    @F.pandas_udf("tokens long, posteriors array<double>")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            tokens, traits = zip(*map(text_traits, texts), strict=True) if len(texts) else ((), ())
            scores = np.array(traits).reshape(len(texts), -1) @ weights.T + intercepts if len(texts) else np.zeros((0, 1))
            scores = np.exp(scores - scores.max(1, keepdims=True))
            yield pd.DataFrame({"tokens": tokens, "posteriors": list(scores / scores.sum(1, keepdims=True))})

    return docs.select("doc_id", predict("text").alias("p")).select("doc_id", "p.tokens", "p.posteriors")


def _rate(steps: list[np.ndarray], most: float) -> Column:
    """A document's rate after all ``steps``: from 1 along its posteriors, within 0 and ``most``."""
    if not steps:
        return F.lit(1.0)
    taken = F.array(*[F.array(*[F.lit(float(x)) for x in step]) for step in steps])

    def move(rate: Column, step: Column) -> Column:
        change = F.aggregate(F.zip_with("posteriors", step, lambda p, s: p * s), F.lit(0.0), lambda a, b: a + b)
        return F.least(F.lit(float(most)), F.greatest(F.lit(0.0), rate - change))

    return F.aggregate(taken, F.lit(1.0), move)


def fit_rates(members: DataFrame, targets, most: float = float("inf"), tolerance: float = 1e-4) -> Column:
    """The column of document rates under which expected domain totals come closest to ``targets``.

    ``members`` has ``tokens, posteriors`` and is read once per step: hand over a stored table.
    ``targets`` maps the domains' present totals, an array, to those wanted. Least squares, each
    domain measured against its present size, are minimised by projected gradient: Spark sums the
    expected totals, and the gradient moves all rates at once. A rate so depends on the steps and
    on the document's own posteriors only. With ``most`` 1 no document is repeated.

    While it at least halves the error, a step solves for the totals as if no further rate met its bounds. Otherwise
    the plain gradient is followed, further each time, and a step that makes matters worse is taken back.
    Stops when no total is off by more than ``tolerance`` of the corpus, or when targets can't be met and a
    plain step mends less than a thousandth of the error.
    """
    width = members.select(F.max(F.size("posteriors"))).first()[0] or 0
    pairs = [(k, m) for k in range(width) for m in range(k + 1)]
    p = F.col("posteriors")

    def symmetric(values) -> np.ndarray:
        out = np.zeros((width, width))
        for (k, m), value in zip(pairs, values, strict=True):
            out[k, m] = out[m, k] = value or 0.0
        return out

    steps: list[np.ndarray] = []
    wanted = present = off = movable = None
    error, reach = float("inf"), 0  # the reach of a plain step; 0 stands for a solved one
    while width:
        rate = _rate(steps, most)
        inside = ((rate > 0) & (rate < most)) | F.lit(not steps)
        row = members.agg(
            *[F.sum(F.col("tokens") * rate * p[k]) for k in range(width)],
            *[F.sum(F.when(inside, F.col("tokens") * p[k] * p[m])) for k, m in pairs],
        ).first()
        totals = np.array([x or 0.0 for x in row[:width]])
        if present is None:
            present, wanted = np.maximum(totals, 1.0), np.asarray(targets(totals), np.float64)
        new = float(((totals - wanted) ** 2 / present).sum())
        mended = 1 - new / error if error else 0.0
        if mended > 0:
            error, off, movable = new, totals - wanted, symmetric(row[width:])
        else:
            steps.pop()
        if np.abs(off).max() <= tolerance * present.sum() or (reach == 1 and mended <= 1e-3):
            break
        if mended > 0.5:
            reach = 0
        else:
            reach = 2 * reach if reach and mended > 1e-3 else 1
        steps.append(reach * off / present if reach else np.linalg.pinv(movable, rcond=1e-9, hermitian=True) @ off)
    return _rate(steps, most)


def mix(docs: DataFrame, labelled: DataFrame, targets, most: float = float("inf")) -> DataFrame:
    """``doc_id, tokens, posteriors, rate, copies`` for every row of ``docs`` (``doc_id, text``).

    ``copies`` is how often the document goes into the mixture: its rate, rounded up or down by
    a hash of its id, so that repeated runs agree and totals are met on average. ``targets`` gets
    the domains in order and their present totals. Null and empty texts have no tokens. Without
    labels every rate is 1.
    """
    spark = docs.sparkSession
    domains, weights, intercepts = domain_classifier(labelled)
    if not domains:
        weights, intercepts = np.zeros((1, len(text_traits("")[1]))), np.zeros(1)
    at = job_dir(spark, "memberships", unique=True)
    memberships(docs, weights, intercepts).write.parquet(at)
    members = spark.read.parquet(at)
    rate = fit_rates(members, lambda totals: targets(domains, totals) if domains else totals, most)
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    return members.withColumn("rate", rate).withColumn("copies", F.floor(F.col("rate") + 1e-9 + chance * (1 - 2e-9)).cast("int"))


def little_low_quality(domains: list, totals: np.ndarray) -> np.ndarray:
    """Targets for the quality labels 0 and 1: all of the good words, and few enough of the others."""
    low = np.array([d == 0 for d in domains])
    most = totals[~low].sum() * LOW_QUALITY_SHARE / (1 - LOW_QUALITY_SHARE)
    return np.where(low & ~low.all(), np.minimum(totals, most), totals)


def mix_by_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """:func:`mix` with the quality that a sample of ``labels`` teaches as domains."""
    chosen = labels.where(F.col("quality").isNotNull()).select("doc_id", F.col("quality").alias("domain"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "domain").limit(TRAINING_ROWS)
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return mix(docs, labelled, little_low_quality, most=1.0)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rates and copies of all documents in a mixture with at most 5 percent low-quality words."""
    return mix_by_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
