"""Vectorised hashes of words and word shingles for many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_ONE = np.uint64(1)
BASE = np.uint64(0xD1342543DE82EF95)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
# One random odd number for each byte value.
BYTE = np.random.default_rng(20).integers(0, 1 << 63, 256, dtype=np.uint64) << _ONE | _ONE
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64; kept for later calls."""
    if len(_powers["up"]) < n:
        size = max(n, 2 * len(_powers["up"]))
        for name, base in (("up", BASE), ("down", INVERSE)):
            full = np.full(size, base, np.uint64)
            full[0] = _ONE
            _powers[name] = np.cumprod(full)
    return _powers["up"][:n], _powers["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit number over all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def in_slices(texts: Iterable[bytes], limit: int = 1 << 19) -> Iterator[tuple[int, list[bytes]]]:
    """Groups of texts of about ``limit`` bytes, with the number of the first; a longer text stands alone.

    Texts are taken one by one, so only one group is in memory.
    """
    start, part, size = 0, [], 0
    for i, text in enumerate(texts):
        if part and size + len(text) > limit:
            yield start, part
            start, part, size = i, [], 0
        part.append(text)
        size += len(text)
    if part:
        yield start, part


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each word the number of its text."""
    raw = np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)
    blank = _SPACE[raw]
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    up, down = powers(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(BYTE[raw] * up[:-1], out=sums[1:])
    first = np.cumsum([1, *[len(t) + 1 for t in texts]])
    return mix((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(first, starts, side="right") - 1


def shingles(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` neighbouring words, and the number of their text.

    A text of fewer words has one shingle of all its words; a text without words has none.
    """
    words, owner = word_hashes(texts)
    counts = np.bincount(owner, minlength=len(texts))
    out = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for k in range(width):
        out = out * BASE + words[k:k + len(out)]
    whole = owner[:len(out)] == owner[width - 1:] if len(out) else np.zeros(0, bool)
    out, of = mix(out[whole]), owner[:len(whole)][whole]
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        begin = np.cumsum(counts) - counts
        extra = np.zeros(len(short), np.uint64)
        for j, i in enumerate(short):
            for w in words[begin[i]:begin[i] + counts[i]]:
                extra[j:j + 1] = extra[j:j + 1] * BASE + w
        order = np.argsort(np.concatenate([of, short]), kind="stable")
        out, of = np.concatenate([out, mix(extra + counts[short].astype(np.uint64))])[order], np.concatenate([of, short])[order]
    return out, of
