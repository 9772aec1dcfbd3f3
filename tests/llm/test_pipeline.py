"""The corpus pipeline: every stage does its part on what the one before kept."""

import random

import corpus_pipeline


def test_stages_act_in_turn(spark, tmp_path):
    # Made-up documents: clean ones, toxic ones (a made-up insult), a near copy and a passage held by two.
    rng = random.Random(8)
    names = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(3, 8))) for _ in range(600)]
    passage = " ".join(rng.choice(names) for _ in range(60))
    docs, labels = [], []
    for i in range(400):
        words = [rng.choice(names) for _ in range(90)]
        if i % 5 == 0:
            words[rng.randrange(90)] = "zorgblat"
        docs.append([i, " ".join(words)])
        labels.append((i, 1, int(i % 5 == 0)))
    docs[11][1] = docs[7][1].rsplit(" ", 1)[0] + " changed"
    docs[21][1] += " " + passage
    docs[22][1] = "é" + passage + " " + docs[22][1]
    docs += [[900, None], [901, ""]]
    rows = [(i, t, "en", None, len(t or ""), "x", 7) for i, t in docs]
    columns = "doc_id long, text string, lang string, source string, n_chars long, changed string, n_removed int"
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, kept, str(tmp_path))
        if name != "packing":
            assert out.columns == kept.columns
        out.write.parquet(f"{tmp_path}/{name.replace(' ', '_')}")
        kept = spark.read.parquet(f"{tmp_path}/{name.replace(' ', '_')}")
        seen[name] = {r["doc_id"]: r.asDict() for r in kept.collect()} if name != "packing" else kept.collect()
    clean = {i for i, _ in docs if i >= 900 or i % 5}
    assert set(seen["toxicity"]) == clean
    assert set(seen["near duplicates"]) == clean - {11} == set(seen["mixing"])
    assert {i for r in seen["packing"] for i in r["doc_ids"]} == set(seen["mixing"])
    after = seen["repeated passages"]
    assert passage in after[21]["text"] and passage not in after[22]["text"] and after[22]["text"].startswith("é")
    assert all((r["changed"], r["n_removed"]) == ("x", 7) for r in after.values())
    assert all(r["n_chars"] == len(r["text"] or "") for r in after.values()) and after[900]["text"] is None
