"""Word shingles of texts as 64-bit hashes, computed for many texts at once.

Words are runs of bytes other than blank, tab, line feed, vertical tab, form feed and carriage
return; A-Z count as a-z and every other byte as it is. A text of fewer words than a shingle
has one shingle of all its words; a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BYTE_CODE = np.random.default_rng(20_110).integers(1, 1 << 63, 256, dtype=np.uint64)
_EXACT_CODE = _BYTE_CODE.copy()
_BYTE_CODE[ord("A") : ord("Z") + 1] = _BYTE_CODE[ord("a") : ord("z") + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (two multiply-xorshift steps)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_slices(texts: pa.Array, limit: int = 1 << 21) -> Iterator[pa.Array]:
    """Consecutive slices of ``texts`` of about ``limit`` bytes, a longer text alone, so that
    memory depends on the longest text and not on the batch."""
    offsets = _offsets(texts)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        yield texts.slice(start, stop - start)
        start = stop


def _offsets(texts: pa.Array) -> np.ndarray:
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    kind = np.int64 if wide else np.int32
    return np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts (and the end).
    A null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("" if "string" in str(texts.type) else b"")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = _offsets(texts)
    data = texts.buffers()[2]
    flat = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return flat, offsets - offsets[0]


_powers = {"n": 0}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if _powers["n"] < n:
        size = max(n, 1 << 21)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
        _powers["n"] = size
    return _powers["up"][:n], _powers["down"][:n]


def prefix_sums(data: np.ndarray, codes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sums ``s`` and factors ``f`` such that ``(s[b] - s[a]) * f[a]`` is a hash of ``data[a:b]``
    wherever these bytes stand."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_EXACT_CODE if codes is None else codes)[data] * up[:-1], out=sums[1:])
    return sums, down


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of all texts in order, and the number of words of each text."""
    data, offsets = text_bytes(texts)
    n = len(data)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < n]
    begins[first] = inside[first]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    last = offsets[1:][offsets[1:] > 0] - 1
    ends[last] = inside[last]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums, down = prefix_sums(data, _BYTE_CODE)
    hashes = mix((sums[stops] - sums[starts]) * down[starts])
    counts = np.diff(np.searchsorted(starts, offsets))
    return hashes, counts


def shingle_hashes(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every shingle of ``words`` words in order (repeats included), and the number of
    shingles of each text."""
    hashes, n_words = word_hashes(texts)
    n_shingles = np.where(n_words >= words, n_words - words + 1, (n_words > 0).astype(np.int64))
    if not len(hashes):
        return hashes, n_shingles
    starts = np.cumsum(n_words) - n_words
    at = np.arange(n_shingles.sum()) + np.repeat(starts - (np.cumsum(n_shingles) - n_shingles), n_shingles)
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    out, factor = padded[at], _BASE
    for k in range(1, words):
        out += padded[at + k] * factor
        factor = np.uint64(int(factor) * int(_BASE) & (1 << 64) - 1)
    for text in np.flatnonzero((n_words > 0) & (n_words < words)).tolist():
        place, own = int(n_shingles[:text].sum()), hashes[starts[text] : starts[text] + n_words[text]].tolist()
        out[place] = (len(own) + sum(h * pow(int(_BASE), k, 1 << 64) for k, h in enumerate(own))) & (1 << 64) - 1
    out = mix(out)
    return out, n_shingles


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one text after the other, and their counts."""
    hashes, counts = shingle_hashes(texts, words)
    stops = np.cumsum(counts)
    sets = [np.unique(hashes[b - n : b]) for b, n in zip(stops, counts, strict=True)]
    sizes = np.array([len(s) for s in sets], np.int64)
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), sizes
