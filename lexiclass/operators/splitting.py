"""Splits many runs of unspaced text at once by the words of a dictionary, with arrays instead of a loop over characters."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# So many characters are split at once; what is kept for each of them takes about 150 bytes.
CHUNK_CHARS = 1 << 18

_CHARS = 1 << 21  # more than there are code points
_NO_WORD = 1 << 62


def word_levels(known: dict[str, int | None]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Keys and costs of the words of one character, of two, and so on; ``known`` also holds each word's beginnings.

    A key joins the place of the word without its last character, one level up, and that character. Keys ascend.
    """
    by_length: dict[int, list[str]] = {}
    for word in known:
        by_length.setdefault(len(word), []).append(word)
    levels, places = [], {"": 0}
    for length in sorted(by_length):
        keyed = sorted((places[word[:-1]] * _CHARS + ord(word[-1]), word) for word in by_length[length])
        places = {word: place for place, (_, word) in enumerate(keyed)}
        costs = [_NO_WORD if known[word] is None else known[word] for _, word in keyed]
        levels.append((np.array([key for key, _ in keyed], np.int64), np.array(costs, np.int64)))
    return levels


def _costs(codes: np.ndarray, left: np.ndarray, levels: list) -> list[np.ndarray]:
    """For each word length, the cost of the word that begins at each character; ``left`` characters remain in its run."""
    at, place, found = np.arange(len(codes)), np.zeros(len(codes), np.int64), []
    for length, (keys, costs) in enumerate(levels, 1):
        inside = left[at] >= length
        at = at[inside]
        key = place[inside] * _CHARS + codes[at + length - 1]
        place = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        known = keys[place] == key
        at, place = at[known], place[known]
        found.append(np.full(len(codes), _NO_WORD))
        found[-1][at] = costs[place]
    return found or [np.full(len(codes), _NO_WORD)]


def _cheapest(costs: list[np.ndarray], to_end: np.ndarray) -> np.ndarray:
    """The length of the word to take at each character, so that the words up to the end of its stretch cost least.

    Ties go to fewer words, then to the shorter word. All characters that are equally far from the
    end of their stretch are settled together, the last ones first.
    """
    longest = int(to_end.max())
    unit = longest + 1  # a word's cost counts more than any number of words
    order = np.argsort(to_end.astype(np.uint16) if longest < 1 << 16 else to_end, kind="stable")
    ends = np.cumsum(np.bincount(to_end))
    totals, steps = np.zeros(len(to_end) + 1, np.int64), np.ones(len(to_end), np.int64)
    for far in range(1, longest + 1):
        at = order[ends[far - 1] : ends[far]]
        best = costs[0][at] * unit + (totals[at + 1] if far > 1 else 0)
        step = np.ones(len(at), np.int64)
        for length in range(2, min(far, len(costs)) + 1):
            cost = costs[length - 1][at]
            total = np.where(cost == _NO_WORD, _NO_WORD, cost * unit + (totals[at + length] if far > length else 0))
            better = total < best
            best, step = np.where(better, total, best), np.where(better, length, step)
        totals[at], steps[at] = best + 1, step
    return steps


def word_starts(codes: np.ndarray, left: np.ndarray, levels: list, unknown_cost: int, greedy: bool) -> np.ndarray:
    """Whether a word begins at each character of the runs joined in ``codes``.

    Runs are first cut into stretches, wherever no word crosses, as every split stops there.
    """
    size = len(codes)
    costs = _costs(codes, left, levels)
    costs[0][costs[0] == _NO_WORD] = unknown_cost
    steps = np.ones(size, np.int64)
    for length, cost in enumerate(costs[1:], 2):
        steps[cost != _NO_WORD] = length
    reach = np.maximum.accumulate(np.arange(size) + steps)
    cut = np.ones(size + 1, bool)
    cut[1:] = reach == np.arange(1, size + 1)
    cuts = np.flatnonzero(cut)
    if not greedy:
        steps = _cheapest(costs, np.repeat(cuts[1:], np.diff(cuts)) - np.arange(size))
    starts, at = cut[:-1].copy(), cuts[:-1]
    while len(at):
        at = at + steps[at]
        at = at[~cut[at]]
        starts[at] = True
    return starts


def _split(pieces: pa.Array, sizes: np.ndarray, levels: list, unknown_cost: int, greedy: bool) -> tuple[pa.Array, np.ndarray]:
    """The tokens of ``pieces`` in one array, and how many each piece has."""
    text = "".join(pieces.to_numpy(zero_copy_only=False))
    codes, data = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64), text.encode()
    ends = np.cumsum(sizes)
    begins = ends - sizes
    whole = codes[begins] == ord(" ")
    starts = np.zeros(len(codes), bool)
    run = np.repeat(~whole, sizes)
    if run.any():
        left = (np.repeat(ends, sizes) - np.arange(len(codes)))[run]
        starts[run] = word_starts(codes[run], left, levels, unknown_cost, greedy)
    starts[begins[whole]] = starts[begins[whole] + 1] = True  # the mark becomes a token of its own, left out below
    tokens = np.flatnonzero(starts)
    places = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)  # where characters begin in UTF-8
    offsets = np.append(places[tokens], len(data)).astype(np.int32)
    found = pa.StringArray.from_buffers(len(tokens), pa.py_buffer(offsets), pa.py_buffer(data))
    return found.filter(pa.array(codes[tokens] != ord(" "))), np.add.reduceat(starts, begins, dtype=np.int64) - whole


def split_pieces(rows: pa.Array, levels: list, unknown_cost: int, greedy: bool) -> pa.Array:
    """The tokens of each row's pieces: runs are split into words, and a piece after a space is a token as it stands."""
    pieces = rows.flatten()
    sizes = pc.utf8_length(pieces).to_numpy().astype(np.int64)
    chunk = (np.cumsum(sizes) - sizes) // CHUNK_CHARS
    bounds = [*np.flatnonzero(np.diff(chunk, prepend=-1)), len(pieces)]
    parts = [_split(pieces[a:b], sizes[a:b], levels, unknown_cost, greedy) for a, b in zip(bounds, bounds[1:])]
    counts = np.concatenate([[0], *(count for _, count in parts)])
    row_ends = np.concatenate([[0], np.cumsum(pc.list_value_length(rows).fill_null(0).to_numpy())])
    offsets = pa.array(np.cumsum(counts)[row_ends], pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.concat_arrays([pa.array([], pa.string()), *(found for found, _ in parts)]))
