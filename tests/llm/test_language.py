"""Language identification: mixtures, texts without letters and accuracy on unseen texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from lexiclass.llm import language

SYLLABLES = {"aa": "ka ro ti mu ne", "bb": "schu pfle grü tza ber", "cc": "ção lho nha ei ou"}


def text(lang, words, seed):
    """Made-up words of one made-up language."""
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4))) for _ in range(words))


def test_unseen_texts_and_mixtures(spark):
    rows = [(i, text(lang, 40, i), lang, "clash") for i in range(30) for lang in SYLLABLES] + [(99, "x", None, "clash")]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string, score string"))
    assert model.languages == tuple(sorted(SYLLABLES)) and np.allclose(model.cells.sum(1), 1)
    tests = [(text(lang, 12, -i - 1), lang) for i in range(20) for lang in SYLLABLES]
    tests += [(None, "und"), ("", "und"), ("12 !! $", "und"), ("😀".encode("utf-16", "surrogatepass").decode("utf-16"), "und")]
    found = spark.createDataFrame(tests, "text string, lang string").select(
        "lang", language.identify(F.col("text"), model).alias("f")
    )
    assert all(r["lang"] == r["f"]["lang_pred"] and 0 <= r["f"]["score"] <= 1 for r in found.collect())
    mixed = model.mixture(text("aa", 60, "m") + " " + text("bb", 30, "m"))
    assert set(mixed) == {"aa", "bb"} and mixed["aa"] > mixed["bb"] > 0.2
    assert len(model.mixture(text("cc", 80, "m"))) == 1


def test_without_labelled_texts_nothing_is_determined(spark):
    model = language.learn_languages(spark.createDataFrame([("a b", None)], "text string, lang string"))
    assert spark.range(1).select(language.identify(F.lit("abc"), model).alias("f")).first()["f"]["lang_pred"] == "und"
