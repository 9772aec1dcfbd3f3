"""Mixing: totals meet their targets, clean texts stay, odd rows have defined rates."""

import random

import numpy as np
from pyspark.sql import functions as F

from lexiclass.llm import mixing


def test_rates_bring_soft_totals_to_their_targets(spark):
    rng = np.random.default_rng(2)
    shares = rng.dirichlet([0.4, 0.4, 0.4], 500)
    rows = [(i, int(t), s.tolist()) for i, (t, s) in enumerate(zip(rng.integers(0, 900, 500), shares, strict=True))]
    members = spark.createDataFrame(rows, "doc_id long, tokens long, posteriors array<double>")
    wanted = np.array([0.2, 1.5, 1.0])
    rated = members.withColumn("rate", mixing.fit_rates(members, lambda totals: totals * wanted, tolerance=1e-4)).toPandas()
    p = np.stack(rated["posteriors"])
    got = (rated["tokens"] * rated["rate"]).to_numpy() @ p
    assert np.allclose(got, rated["tokens"].to_numpy() @ p * wanted, rtol=0.01) and rated["rate"].min() >= 0
    # The settings that jobs use keep every total within a ten-thousandth of the corpus.
    rated = members.withColumn("rate", mixing.fit_rates(members, lambda totals: totals * wanted)).toPandas()
    off = (rated["tokens"] * rated["rate"]).to_numpy() @ p - rated["tokens"].to_numpy() @ p * wanted
    assert np.abs(off).max() <= 1e-4 * rated["tokens"].sum()


def test_rates_without_repeats_come_as_close_as_they_can(spark):
    rng = np.random.default_rng(3)
    shares = rng.dirichlet([0.3, 0.6], 400)
    tokens = rng.integers(0, 900, 400)
    rows = [(i, int(t), s.tolist()) for i, (t, s) in enumerate(zip(tokens, shares, strict=True))]
    members = spark.createDataFrame(rows, "doc_id long, tokens long, posteriors array<double>")
    present = tokens @ shares
    wanted = present * [0.1, 1.0]
    rates = np.array([r[0] for r in members.select(mixing.fit_rates(members, lambda _: wanted, most=1.0)).collect()])

    def error(rates):
        return (((tokens * rates) @ shares - wanted) ** 2 / present).sum()

    plain = np.ones(400)  # plain projected gradient with many small steps
    for _ in range(20_000):
        gradient = shares @ (((tokens * plain) @ shares - wanted) / present)
        plain = np.clip(plain - 0.3 * gradient, 0, 1)
    assert rates.min() >= 0 and rates.max() <= 1 and error(rates) <= error(plain) * 1.02 + 1e-6 * tokens.sum()


def test_junk_is_thinned_and_clean_texts_stay(spark):
    rng = random.Random(4)
    docs, labels = [], []
    for i in range(1200):
        words = ["".join(rng.choices("etaoinshr", k=rng.randint(2, 8))) for _ in range(rng.randint(20, 60))]
        junk = i % 3 == 0
        docs.append((i, " ".join(w + "#$" if junk else w for w in words), 7.0))
        labels.append((i, None if i % 10 == 9 else int(not junk)))
    docs += [(5000, None, 7.0), (5001, "", 7.0), (3, "again", 7.0)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, rate double")
    found = mixing.mix_by_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int")).toPandas()
    assert len(found) == 1203 and found["copies"].isin([0, 1]).all()
    known = found[(found["doc_id"] < 1200) & (found["tokens"] > 1)]
    junk = known["doc_id"] % 3 == 0
    assert known[~junk]["copies"].mean() > 0.99
    assert known[junk]["tokens"][known["copies"] == 1].sum() < 0.08 * known["tokens"][known["copies"] == 1].sum()


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert mixing.mix_by_quality(docs, none).first()["copies"] == 1
    assert mixing.mix_by_quality(docs.where(F.lit(False)), none).count() == 0
