"""Byte-pair encoding of texts and decoding of token ids, with merges done for many words at once.

Reads a tokenizer file (JSON) with lower-casing, white space dropped and a suffix that marks the
last symbol of a word. The file is read once on the driver and travels with the tasks.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from wardflow.llm.shingles import text_slices

_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
#: So many different words are remembered in a task before it starts over.
_REMEMBERED = 400_000
_NONE = np.iinfo(np.int64).max


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary: printable
    Latin-1 characters for themselves, the other bytes for letters from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(rest)) for b in range(256)]


class BpeVocabulary:
    """Tokens and merge rules of a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        ids, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        every = ids | self.special
        self.tokens = [""] * (max(every.values()) + 1)
        for token, i in every.items():
            self.tokens[i] = token
        letters = _byte_letters()
        self.inner = np.array([ids[x] for x in letters])
        self.last = np.array([ids[x + suffix] for x in letters])
        rules = [(ids[a] * len(self.tokens) + ids[b], rank, ids[a + b]) for rank, (a, b) in enumerate(spec["model"]["merges"])]
        self.pairs, self.ranks, self.merged = np.array(sorted(rules), np.int64).T.copy()

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words one after the other, and the number of tokens of each.

        The symbols of all words lie in one array. Each round finds every word's lowest-ranked
        pair and merges all its occurrences there, from left to right without overlap; words
        without a known pair leave the array.
        """
        raw = [w.encode() for w in words]
        sizes = np.array([len(w) for w in raw], np.int64)
        data = np.frombuffer(b"".join(raw), np.uint8)
        symbols, word = self.inner[data], np.repeat(np.arange(len(raw)), sizes)
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.last[data[ends]]
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            pair = symbols[:-1] * len(self.tokens) + symbols[1:]
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            rank = np.full(len(symbols), _NONE)
            rank[:-1] = np.where((self.pairs[at] == pair) & (word[:-1] == word[1:]), self.ranks[at], _NONE)
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(word)]))
            finished = best == _NONE
            done.append((word[finished], symbols[finished]))
            hits = np.flatnonzero((rank == best) & ~finished)
            if len(hits):  # of touching occurrences, the first, third and so on
                order = np.arange(len(hits))
                run = np.maximum.accumulate(np.where(np.r_[True, np.diff(hits) != 1], order, 0))
                hits = hits[(order - run) % 2 == 0]
                symbols[hits] = self.merged[at[hits]]
            gone = finished.copy()
            gone[hits + 1] = True
            symbols, word = symbols[~gone], word[~gone]
        owner, flat = (np.concatenate(x) for x in zip(*done, strict=True)) if done else (np.zeros(0, np.int64),) * 2
        order = np.argsort(owner, kind="stable")
        return flat[order], np.bincount(owner, minlength=len(raw))


def _normal(text: str) -> str:
    if text.isascii():
        return text.lower()
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()  # lower() would look at what follows a sigma


class _Encoder:
    def __init__(self, vocabulary: BpeVocabulary):
        self.vocabulary = vocabulary
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(vocabulary.special, key=len, reverse=True))) + ")")
        self.forget()

    def forget(self) -> None:
        """Start over with the special tokens, each a word of its own (it cannot occur in the
        lower-cased text under this key)."""
        self.known = {("special", t): i for i, t in enumerate(self.vocabulary.special)}
        self.flat = np.array(list(self.vocabulary.special.values()), np.int64)
        self.sizes = np.ones(len(self.known), np.int64)

    def words(self, text: str) -> list:
        if "<|" not in text:
            return _WORDS.findall(_normal(text))
        out: list = []
        for part in self.special.split(text):
            out += [("special", part)] if part in self.vocabulary.special else _WORDS.findall(_normal(part))
        return out

    def __call__(self, texts: pa.Array) -> pa.Array:
        split = [self.words(t or "") for t in texts.to_pylist()]
        if len(self.known) > _REMEMBERED:
            self.forget()
        new = list({w for words in split for w in words} - self.known.keys())
        if new:
            flat, sizes = self.vocabulary.merge(new)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.flat, self.sizes = np.concatenate([self.flat, flat]), np.concatenate([self.sizes, sizes])
        get = self.known.__getitem__
        words = np.fromiter((i for own in split for i in map(get, own)), np.int64, sum(map(len, split)))
        begins, sizes = (np.cumsum(self.sizes) - self.sizes)[words], self.sizes[words]
        stops = np.cumsum(sizes)
        ids = self.flat[np.arange(int(sizes.sum())) + np.repeat(begins - (stops - sizes), sizes)].astype(np.int32)
        per_text = np.r_[0, stops][np.r_[0, np.cumsum([len(own) for own in split])].astype(np.int64)]
        return pa.ListArray.from_arrays(pa.array(per_text.astype(np.int32)), pa.array(ids))


def bpe_encode(text: str | Column, vocabulary: BpeVocabulary) -> Column:
    """Token ids (array of int) of a text. A null or empty text has none. Special tokens that
    stand in the text are recognised; none are added."""

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(vocabulary)
        for batch in batches:
            parts = [encoder(texts) for texts in text_slices(batch)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return _arrow(encode, "array<int>")(text)


def bpe_decode(ids: str | Column, vocabulary: BpeVocabulary) -> Column:
    """The tokens of an array of ids as text, joined by blanks, special tokens included. Null or
    empty arrays give an empty text; an unknown or null id raises an error."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = pa.array(vocabulary.tokens)
        for batch in batches:
            tokens = names.take(batch.flatten())
            sizes = pc.fill_null(pc.list_value_length(batch), 0).to_numpy(zero_copy_only=False)
            lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32)), tokens)
            yield pc.binary_join(lists, " ")

    return _arrow(decode, "string")(ids)


def _arrow(function: Callable, kind: str) -> Callable:
    function.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(function, kind)
