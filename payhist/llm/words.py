"""Vectorised word and shingle hashes of many texts at once.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return, with A-Z lowered.  Words are hashed with prefix sums
of a polynomial over the texts' UTF-8 bytes, so no Python loop runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

#: Bytes of text that are hashed together; bounds the memory of a task whatever the batch.
CHUNK_BYTES = 1 << 18
SPACES = b" \t\n\v\f\r"
_U = np.uint64
_BASE, _STEP = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    return values


_VALUES = _byte_values()
_IS_SPACE = np.isin(np.arange(256), np.frombuffer(SPACES, dtype=np.uint8))
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2^64 for i below ``n``; kept between calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        have[0] = 1
        _powers[base] = have = np.cumprod(have, dtype=np.uint64)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers whose every output bit depends on every input bit."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair, equal for equal runs wherever they stand."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _power(base, len(values)), dtype=np.uint64)])
    inverse = pow(base, -1, 2**64)
    return mix((sums[ends] - sums[starts]) * _power(inverse, len(values))[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of one chunk of texts: hash, byte span, and the text each belongs to."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_of: np.ndarray
    #: First byte of each text in ``data``.
    offsets: np.ndarray
    #: Position of the chunk's first text among all texts.
    first: int

    def bounds(self) -> np.ndarray:
        """Word range of each text: text i has words ``bounds[i]`` to ``bounds[i + 1]``."""
        return np.searchsorted(self.text_of, np.arange(len(self.offsets) + 1))


def chunks(texts: Sequence[str | None], size: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Encoded texts in groups of about ``size`` bytes, with the position of each group's first; null reads as empty."""
    group: list[bytes] = []
    held = first = 0
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
        if group and held + len(data) > size:
            yield first, group
            group, held, first = [], 0, i
        group.append(data)
        held += len(data)
    if group:
        yield first, group


def hash_words(texts: Sequence[str | None]) -> Iterator[Words]:
    """The words of all texts, chunk by chunk, in order."""
    for first, group in chunks(texts):
        data = np.frombuffer(b"\n".join(group) + b"\n", dtype=np.uint8)
        offsets = np.cumsum([0, *(len(d) + 1 for d in group[:-1])])
        space = _IS_SPACE[data]
        before = np.concatenate([[True], space[:-1]])
        starts, ends = np.flatnonzero(~space & before), np.flatnonzero(space & ~before)
        yield Words(data, run_hashes(_VALUES[data], starts, ends, _BASE), starts, ends,
                    np.searchsorted(offsets, starts, side="right") - 1, offsets, first)


def shingles(hashes: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words, and the range of each text's runs.

    A text with fewer words has its whole sequence as its only run; one
    without words has none.
    """
    counts = np.diff(bounds)
    runs = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(runs)])
    place = np.arange(out[-1]) - np.repeat(out[:-1], runs)
    starts = np.repeat(bounds[:-1], runs) + place
    return run_hashes(hashes, starts, starts + np.repeat(np.minimum(counts, k), runs), _STEP), out


def shingle_sets(texts: Sequence[str | None], k: int = 5) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, sorted."""
    for w in hash_words(texts):
        values, out = shingles(w.hashes, w.bounds(), k)
        for a, b in zip(out[:-1], out[1:]):
            yield np.unique(values[a:b])
