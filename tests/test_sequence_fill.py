import random
import re
from collections import Counter

from lexiclass.plans.sequence_fill import best_fit, packed_sequence_fill, sequence_fill


def placed_one_by_one(lengths, room):
    sequences = []
    for length in sorted(lengths, reverse=True):
        fitting = [s for s in sequences if s[0] + length <= room]
        if fitting:
            chosen = min(fitting, key=lambda s: (-s[0], s[1]))
        else:
            chosen = [0, 0]
            sequences.append(chosen)
        chosen[0] += length
        chosen[1] += 1
    return Counter(map(tuple, sequences))


def test_pieces_placed_together_end_as_if_placed_one_by_one():
    draw = random.Random(7)
    for _ in range(400):
        room = draw.randint(1, 40)
        lengths = [draw.randint(1, draw.randint(1, room)) for _ in range(draw.randint(0, 60))]
        assert best_fit(Counter(lengths), room) == placed_one_by_one(lengths, room)


def test_long_documents_are_cut_and_empty_ones_ignored(spark):
    # Made-up texts: of 6, 5, 4, 3, 2 and 23 words, and three without any.
    texts = [" ".join(["w"] * n) for n in (6, 5, 4, 3, 2, 23)] + [None, "", "?!"]
    got = sequence_fill(spark.createDataFrame([(t,) for t in texts], "text string"), room=10)
    rows = Counter(tuple(r) for r in got.collect())
    assert rows == Counter({(10, 1, 1.0): 2, (10, 2, 1.0): 1, (10, 3, 1.0): 1, (3, 1, 0.3): 1})
    none = spark.createDataFrame([], "text string")
    assert sequence_fill(none).count() == 0


def test_documents_of_a_table(spark, sf0001):
    texts = [r["text"] or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
    sizes = [len(re.findall(r"[0-9]+(?:\.[0-9]+)?(?:/[0-9]+)?|[^\W\d_]+", t)) for t in texts]
    lengths = [2048] * sum(n // 2048 for n in sizes) + [n % 2048 for n in sizes if n % 2048]
    got = packed_sequence_fill(spark, sf0001)
    assert Counter((r["tokens"], r["documents"]) for r in got.collect()) == placed_one_by_one(lengths, 2048)
