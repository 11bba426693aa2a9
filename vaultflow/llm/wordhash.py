"""Vectorised word and word-window hashes for many texts at once.

A word is a run of bytes other than space and the ASCII controls tab to carriage
return.  Texts are laid end to end in one byte buffer, in chunks of about a
megabyte, and every word gets a 64-bit hash from differences of one running
polynomial sum, so no Python code runs per word.  Hashes depend only on the
bytes of the words: they are the same in every task and every run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

CHUNK_BYTES = 1 << 20

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_WRAP = 1 << 64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, _WRAP)
        self.up = self.down = np.ones(0, dtype=np.uint64)

    def first(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, CHUNK_BYTES + 1)
            steps = np.full(size, self.base, dtype=np.uint64)
            back = np.full(size, self.inverse, dtype=np.uint64)
            steps[0] = back[0] = 1
            self.up, self.down = np.cumprod(steps), np.cumprod(back)
        return self.up[:n], self.down[:n]


_BYTE_POWERS, _WORD_POWERS = _Powers(_BASE), _Powers(_WORD_BASE)


class Words:
    """The words of a chunk of texts: byte ranges, hashes, and where each text's words begin."""

    def __init__(self, texts: list[bytes]):
        joined = b"\n".join(texts) + b"\n"
        self.buffer = joined
        raw = np.frombuffer(joined, dtype=np.uint8)
        space = _IS_SPACE[raw]
        edge = np.flatnonzero(space[1:] != space[:-1]) + 1
        if not space[0]:
            edge = np.concatenate([[0], edge])
        self.starts, self.ends = edge[0::2], edge[1::2]
        lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)) + 1
        text_ends = np.cumsum(lengths)
        # offsets[i]:offsets[i + 1] are the words of text i
        self.offsets = np.concatenate([[0], np.searchsorted(self.starts, text_ends)])
        up, down = _BYTE_POWERS.first(len(raw))
        sums = np.empty(len(raw) + 1, dtype=np.uint64)
        sums[0] = 0
        np.cumsum(_BYTE_VALUE[raw] * up, out=sums[1:])
        self.hashes = mix((sums[self.ends] - sums[self.starts]) * down[self.starts] + (self.ends - self.starts).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """Hash of the ``size`` words from every word on; the last ``size - 1`` entries are left out.

        Windows that run over the end of a text are included: take only starts
        from ``offsets[i]`` to ``offsets[i + 1] - size``.
        """
        n = len(self.hashes)
        if n < size:
            return np.empty(0, dtype=np.uint64)
        up, down = _WORD_POWERS.first(n)
        sums = np.empty(n + 1, dtype=np.uint64)
        sums[0] = 0
        np.cumsum(self.hashes * up, out=sums[1:])
        return mix((sums[size:] - sums[:-size]) * down[: n - size + 1])


def chunks(texts: Iterable[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Split texts into runs of about ``CHUNK_BYTES``; yields the index of the first and the texts."""
    first, held, size = 0, [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= CHUNK_BYTES:
            yield first, held
            first, held, size = first + len(held), [], 0
    if held:
        yield first, held
