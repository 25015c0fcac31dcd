"""Word shingles of texts as sorted sets of hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

GOLDEN, MIX_1, MIX_2 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def mixed(x: np.ndarray) -> np.ndarray:
    """A random-looking 64-bit value for each value (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * MIX_1
    x = (x ^ (x >> np.uint64(27))) * MIX_2
    return x ^ (x >> np.uint64(31))


def chunks(texts: Iterable[str | None], size: int = 1_000_000) -> Iterator[list[str]]:
    """The texts in lists of about `size` characters; null counts as empty."""
    chunk, held = [], 0
    for text in texts:
        chunk.append(text or "")
        held += len(text or "")
        if held >= size:
            yield chunk
            chunk, held = [], 0
    if chunk:
        yield chunk


def runs_of(data: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """The runs of bytes that are letters: where they start, and what they hold. Data begins and ends with others."""
    edges = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    offsets = np.append(0, np.cumsum(edges[1::2] - edges[::2]))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[letter])]
    return edges[::2], pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def shingle_hashes(texts: list[str], words: int = 5) -> list[np.ndarray]:
    """For each text, a hash of every run of `words` words, in order.

    Words are what white space (of ASCII) separates. A text of fewer words has one
    shingle, all of it; a text without words has none.
    """
    encoded = [text.encode("utf-8", "replace") for text in texts]
    data = np.frombuffer(b" " + b" ".join(encoded) + b" ", dtype=np.uint8)
    letter = data > 32
    edge = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    starts, ends = edge[::2], edge[1::2]
    bounds = np.cumsum([1, *(len(text) + 1 for text in encoded)])
    first = np.searchsorted(starts, bounds)
    if not len(starts):
        return [np.empty(0, dtype=np.uint64)] * len(texts)
    lengths = ends - starts
    powers = np.cumprod(np.full(int(lengths.max()), GOLDEN, dtype=np.uint64))
    place = np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(np.append(np.append(0, starts), len(data))))
    values = np.where(letter, data, 0).astype(np.uint64) * powers[np.minimum(place, len(powers) - 1)]
    word = mixed(np.add.reduceat(values, starts) + lengths.astype(np.uint64))
    run = np.zeros(len(word), dtype=np.uint64)
    for k in range(min(words, len(word))):
        run[: len(word) - k] = run[: len(word) - k] * GOLDEN + word[k:]
    run = mixed(run)
    result = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= words:
            result.append(run[a : b - words + 1])
        else:
            short = np.uint64(0)
            for value in word[a:b]:
                short = mixed(np.array([short ^ value]))[0]
            result.append(np.full(int(b > a), short, dtype=np.uint64))
    return result
