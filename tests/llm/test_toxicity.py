"""Toxicity: folding, exceptions, and accuracy on texts the lexicon never saw. All insults are made up."""

import random

from pyspark.sql import functions as F

from lexiclass.llm import toxicity as tox

PLAIN = ["table", "river", "green", "walks", "under", "stone", "paper", "cloud", "seven", "maybe"]


def texts(n, seed):
    """Texts of plain words; every fourth also holds a made-up insult with one of many endings."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = [rng.choice(PLAIN) + rng.choice(["", "ed", "er", "ing"]) for _ in range(rng.randint(5, 60))]
        if i % 4 == 0:
            words.insert(rng.randrange(len(words)), "zorgbl" + rng.choice(["at", "ok", "um", "ish", "en"]))
        rows.append((" ".join(words), int(i % 4 == 0)))
    return rows


def test_folding_undoes_disguise():
    assert tox.fold("Z0rgbl​at!") == tox.fold("zоrgblat") == " zorgbiat "
    assert tox.fold("zórg") == tox.fold("zo\u0301rg") == " zorg "
    assert tox.fold("ＺＯＲＧ") == " zorg " and tox.fold(None).strip() == ""


def test_exception_phrases_do_not_count():
    strength = tox.ToxicLexicon({"zorg": 5.0}, exceptions=("zorg beetle",)).matcher()
    assert strength("a zorg beetle") == 0 < strength("a zorg") and strength("xzorg") == 0
    assert strength("zorg " + "word " * 5000) < strength("zorg")


def test_learned_lexicon_judges_unseen_texts(spark):
    train = spark.createDataFrame(texts(800, 1) + [(None, 0), ("", None)], "text string, toxic int")
    lexicon = tox.learn_lexicon(train)
    held_out = texts(200, 2) + [("ZORGBLXX", 1), (None, 0), ("", 0)]
    scored = spark.createDataFrame(held_out, "text string, toxic int").select("toxic", tox.toxicity(F.col("text"), lexicon))
    assert all((score >= tox.THRESHOLD) == bool(toxic) for toxic, score in scored.collect())


def test_short_words_are_learned_whole(spark):
    rng = random.Random(5)
    rows = [(" ".join([*rng.choices(PLAIN, k=20), ["zq", "zqa", "of"][i % 3]]), int(i % 3 == 0)) for i in range(300)]
    lexicon = tox.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert lexicon.weights.keys() == {"zq "}
    assert lexicon.matcher()("a ZQ, b") > 0 == lexicon.matcher()("a zqa b")


def test_only_near_copies_count_as_one_text(spark):
    rng = random.Random(3)
    common = [p + end for p in PLAIN for end in ("", "ed", "er", "ing")]

    def shuffled(*more):
        return " ".join(rng.sample([*common, *more], len(common) + len(more)))

    copied = [*common[:20], "quendle", *common[20:]]
    rows = [(shuffled(), 0) for _ in range(200)] + [(shuffled("zorgblat"), 1) for _ in range(40)]
    rows += [(" ".join([*copied[:n], "other", *copied[n + 1 :]]), 1) for n in range(20)]
    entries = tox.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int")).weights
    assert "zorgb" in entries and "quend" not in entries


def test_without_labels_every_score_is_low(spark):
    lexicon = tox.learn_lexicon(spark.createDataFrame([], "text string, toxic int"))
    assert spark.range(1).select(tox.toxicity(F.lit("zorgblat"), lexicon)).first()[0] < 0.5
