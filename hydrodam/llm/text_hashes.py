"""Hashing the words of many texts at once with numpy, inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE = 1 << 20  # bytes of texts hashed at a time; longer texts go alone
FEW = 256  # texts in a short batch
ODD = 0x9E3779B97F4A7C15
UPPER_TO_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
IS_SPACE = np.array([b == 32 or 9 <= b <= 13 for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(ODD))


def pieces(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of consecutive texts and the ends of each, from 0 on, in
    pieces of bounded size.  Null texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(ends, ends[at] + PIECE, "right")) - 1)
        yield data[ends[at]:ends[stop]], ends[at:stop + 1] - ends[at]
        at = stop


def short_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The same rows, a few at a time: Spark's batches have up to 10,000, and what is
    made of so many texts at once takes several times their own memory."""
    for batch in batches:
        for at in range(0, len(batch), FEW):
            yield batch[at:at + FEW]


def running_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums S and factors I so that (S[b] - S[a]) * I[a] depends on data[a:b] alone."""
    base = np.uint64(0xD6E8FEB86659FD93)
    inverse = np.uint64(pow(int(base), -1, 1 << 64))
    powers = np.cumprod(np.full(len(data), base, np.uint64))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers, out=sums[1:])
    back = np.ones(len(data) + 1, np.uint64)
    np.cumprod(np.full(len(data), inverse, np.uint64), out=back[1:])
    return sums, back


def word_runs(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``words`` words in
    lower case (A to Z only).  Fewer words count as one run, none as no run."""
    for data, ends in pieces(texts):
        data = UPPER_TO_LOWER[data]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~IS_SPACE[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[ends] = True
        begins = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        stops = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        sums, back = running_hashes(data)
        hashes = mix((sums[stops] - sums[begins]) * back[begins] + (stops - begins).astype(np.uint64))
        runs = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
        for k in range(words):
            runs = mix(runs + hashes[k:k + len(runs)] + np.uint64(k))
        first = np.searchsorted(begins, ends)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= words:
                yield np.unique(runs[a:b - words + 1])
            else:
                whole = np.full(min(b - a, 1), b - a, np.uint64)
                for word in hashes[a:b]:
                    whole = mix(whole ^ word)
                yield whole


def lists(arrays: list[np.ndarray]) -> pa.Array:
    """A column of 64-bit lists."""
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.uint64), *arrays]).view(np.int64))
