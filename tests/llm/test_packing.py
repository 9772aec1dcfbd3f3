"""Packing: exact token ids, full coverage of every document, tight sequences."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lexiclass.llm import packing
from lexiclass.llm.tokens import WordEncoder, tokenizer_json


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 50), max_size=80))
def test_bins_never_overflow_and_have_no_gaps(lengths):
    lengths = np.array(lengths, np.int64)
    bins, offsets = packing.best_two_fit(lengths, 50)
    for b in set(bins.tolist()):
        inside = sorted((o, n) for o, n, x in zip(offsets.tolist(), lengths.tolist(), bins, strict=True) if x == b)
        assert [o for o, _ in inside] == np.cumsum([0] + [n for _, n in inside])[:-1].tolist()
        assert sum(n for _, n in inside) <= 50


def test_two_pieces_replace_the_smallest_when_they_fill_the_gap():
    # Greedy fills 6 + 3 and leaves 1 free; 6 + 2 + 2 is full.
    bins, _ = packing.best_two_fit(np.array([6, 3, 2, 2]), 10)
    assert bins[0] == bins[2] == bins[3] != bins[1]


def test_word_by_word_ids_equal_those_of_the_whole_text():
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(tokenizer_json())
    encoder = WordEncoder(tokenizer_json())
    # Made-up texts with special tokens, marks in a row, odd spaces and letters that change with case.
    for text in ["A word, and. More).. x, y.", "<|startoftext|>Hi<|endoftext|> <|STARTOFTEXT|>", "don't I'LL\t12", "é ́ ΑΣ\x85İ\x1cb", " \n", ""]:
        ids = np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert encoder.encode(text) == ids


@pytest.mark.parametrize("group", [50_000, 40])
def test_sequences_hold_every_token_once(spark, group):
    rows = [(i, "word " * (i * 7 % 90), 1) for i in range(150)] + [(150, None, 1), (151, "a b " * 300, 1), (151, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")
    pieces = packing.token_pieces(docs, tokenizer_json(), capacity=128, with_ids=True).cache()
    packed = packing.pack(pieces, 128, group).collect()
    assert len(packed) == pieces.count()
    total = sum(r["length"] for r in packed)
    assert packing.pack(pieces.limit(0), 128).count() == 0
    out = packing.sequences(pieces, 128, group * 40).collect()
    assert sum(len(r["ids"]) for r in out) == total and max(len(r["ids"]) for r in out) <= 128
    assert len(out) <= total / 128 + pieces.count() / group + 2
    assert packing.sequences(pieces.limit(0), 128).count() == 0

    parts = {}  # every document can be put together again from the sequences
    for r in out:
        ends = [*r["offsets"][1:], len(r["ids"])]
        for doc_id, piece, start, end in zip(r["doc_ids"], r["pieces"], r["offsets"], ends, strict=True):
            parts.setdefault((doc_id, piece), []).append(r["ids"][start:end])
    encoder = WordEncoder(tokenizer_json())
    for doc_id, text, _ in rows[:151]:
        ids = np.frombuffer(encoder.encode(text or ""), "<u4").tolist() + [packing.END_OF_DOCUMENT]
        assert sum((parts[doc_id, n][0] for n in range(-(-len(ids) // 128))), []) == ids
