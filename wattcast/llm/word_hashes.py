"""64-bit hashes of words and word windows, computed with NumPy over many texts at once.

A word is a run of bytes other than space and the controls 0x09 to 0x0D. Hashes
depend only on the bytes, so every task and every run computes the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Bytes handled at once; a few 64-bit arrays of this length exist together.
CHUNK_BYTES = 1 << 18
_ODD = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_FORWARD = _powers(_ODD, CHUNK_BYTES + 1)
_BACKWARD = _powers(pow(_ODD, -1, 1 << 64), CHUNK_BYTES + 1)


def _hash_block(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word in up to CHUNK_BYTES bytes."""
    edges = np.flatnonzero(np.diff(np.concatenate(([True], _IS_SPACE[data], [True]))))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _FORWARD[:len(data)], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _BACKWARD[starts]
    return mix(hashes + (ends - starts).astype(np.uint64)), starts, ends


def hash_words(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end (byte offsets) of every word of a text of any length.

    Blocks end at white space. A single word longer than a block is hashed as a
    chain over its parts, which again depends only on its bytes.
    """
    raw = np.frombuffer(data, dtype=np.uint8)
    if len(raw) <= CHUNK_BYTES:
        return _hash_block(raw)
    parts, at = [], 0
    while at < len(raw):
        stop = min(at + CHUNK_BYTES, len(raw))
        if stop < len(raw):
            spaces = np.flatnonzero(_IS_SPACE[raw[at:stop]])
            if len(spaces):
                stop = at + int(spaces[-1]) + 1
            else:
                first = at
                chained = np.zeros(1, dtype=np.uint64)
                while at < len(raw) and not _IS_SPACE[raw[at]]:
                    spaces = np.flatnonzero(_IS_SPACE[raw[at:at + CHUNK_BYTES]])
                    stop = at + int(spaces[0]) if len(spaces) else min(at + CHUNK_BYTES, len(raw))
                    chained = mix(chained + _hash_block(raw[at:stop])[0])
                    at = stop
                parts.append((chained, np.array([first]), np.array([at])))
                continue
        hashes, starts, ends = _hash_block(raw[at:stop])
        parts.append((hashes, starts + at, ends + at))
        at = stop
    return tuple(np.concatenate(x) for x in zip(*parts))


def hash_many(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first text, word hashes, word starts, word bounds) for runs of short texts.

    `bounds[i]:bounds[i + 1]` are the words of text `first + i`. Word starts are
    byte offsets in the run's texts joined by one newline each.
    """
    at = 0
    while at < len(texts):
        stop, size = at, 0
        while stop < len(texts) and (stop == at or size + len(texts[stop]) < CHUNK_BYTES):
            size += len(texts[stop]) + 1
            stop += 1
        hashes, starts, _ = hash_words(b"\n".join(texts[at:stop]))
        offsets = np.zeros(stop - at + 1, dtype=np.int64)
        np.cumsum([len(t) + 1 for t in texts[at:stop]], out=offsets[1:])
        yield at, hashes, starts, np.searchsorted(starts, offsets)
        at = stop


def hash_windows(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of `width` consecutive words (none if there are fewer words)."""
    count = len(words) - width + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(count, dtype=np.uint64)
    for i in range(width):
        out *= np.uint64(_ODD)
        out += words[i:i + count]
    return mix(out)
