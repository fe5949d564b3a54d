"""Licence scans: notice phrases and identifier tags in texts, and how free they leave a reuse.

One Aho-Corasick automaton finds all phrases and tags in one pass over a text's words. The
expression behind a tag (``GPL-2.0-only WITH Classpath-exception-2.0 OR MIT``) is evaluated by
a shunting-yard parser: a choice is as free as its freest part, a combination as its strictest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Licence phrases that every scan counts, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Further notices, which add labels only.
NOTICES = {
    "gnu affero general public license": "agpl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "creative commons zero": "cc0",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "all rights reserved": "reserved",
}
#: How free each licence family leaves a reuse: 1 without conditions, 0 not at all.
FREEDOM = {
    "agpl": 0.2, "apache": 0.9, "bsd": 1.0, "cc-by": 0.9, "cc-by-nc": 0.1, "cc-by-nd": 0.1, "cc-by-sa": 0.4, "cc0": 1.0,
    "epl": 0.5, "gpl": 0.3, "isc": 1.0, "lgpl": 0.5, "mit": 1.0, "mpl": 0.6, "reserved": 0.0, "unlicense": 1.0,
}
TAG = "spdx license identifier"
#: What an exception (``WITH``) adds to the freedom of its licence.
EXCEPTION = 0.2

_BINDS = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9][a-z0-9.+:-]*)")
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
# Bytes of words stay, with A-Z as a-z; all others separate words.
_FOLD = bytes(c if _WORD.fullmatch(bytes([c])) else 32 for c in bytes(range(256)).lower())

SCAN = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def family(identifier: str) -> str:
    """The licence family of an identifier (``gpl-2.0-only`` is ``gpl``), or the identifier itself."""
    parts = identifier.split("-")
    heads = ["-".join(parts[:n]) for n in range(len(parts), 0, -1)]
    return next((h for h in heads if h in FREEDOM), identifier)


def _apply(operator: str, right: tuple[set, float], left: tuple[set, float]) -> tuple[set, float]:
    if operator == "with":
        return left[0], min(1.0, left[1] + EXCEPTION)
    return left[0] | right[0], (max if operator == "or" else min)(left[1], right[1])


def evaluate(text: str) -> tuple[set[str], float] | None:
    """Labels and freedom of the licence expression at the start of ``text``, in any case.

    It ends with its line, at a sign that no expression holds, or where two names follow each
    other. ``with`` binds closest, then ``and``, then ``or``. An unfinished or unbalanced
    expression gives ``None``; an unknown licence has a freedom of 0.
    """
    text, at = text.lower(), 0
    values: list[tuple[set, float]] = []
    waiting: list[str] = []
    operand = True
    while (token := _TOKEN.match(text, at)) is not None:
        word = token[1]
        if word == "(" and operand:
            waiting.append(word)
        elif word == ")" and not operand:
            while waiting and waiting[-1] != "(":
                values.append(_apply(waiting.pop(), values.pop(), values.pop()))
            if not waiting:
                break
            waiting.pop()
        elif word in _BINDS and not operand:
            while waiting and _BINDS.get(waiting[-1], 0) >= _BINDS[word]:
                values.append(_apply(waiting.pop(), values.pop(), values.pop()))
            waiting.append(word)
            operand = True
        elif operand and word not in _BINDS and word not in "()":
            name = family(word.rstrip(".:+-"))
            values.append(({name}, FREEDOM.get(name, 0.0)))
            operand = False
        else:
            break
        at = token.end()
    if operand or "(" in waiting:
        return None
    while waiting:
        values.append(_apply(waiting.pop(), values.pop(), values.pop()))
    return values[0]


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in [*PHRASES, *NOTICES, TAG]:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def _expressions(text: bytes, tags: list[int]) -> Iterator[tuple[set[str], float]]:
    """Values of the expressions behind the tags that start at the given words of ``text``."""
    last = {start + len(TAG.split()) - 1 for start in tags}
    for n, word in enumerate(_WORD.finditer(text.lower())):
        if n in last:
            line = text[word.end() :].split(b"\n", 1)[0].decode("utf-8", "replace")
            value = evaluate(line.lstrip(" \t:"))
            if value is not None:
                yield value


def scan(text: bytes, automaton: ahocorasick.Automaton) -> dict:
    """The fields of ``SCAN`` for one text in UTF-8."""
    words = b" ".join([b"", *text.translate(_FOLD).split(), b""])
    starts, base, labels, freedom, tags = [], set(), set(), [], []
    before = seen = 0
    for stop, phrase in sorted((end - len(phrase) - 1, phrase) for end, phrase in automaton.iter(words.decode("latin-1"))):
        before, seen = before + words.count(b" ", seen, stop), stop
        if phrase == TAG:
            tags.append(before)
            continue
        label = PHRASES.get(phrase) or NOTICES[phrase]
        if phrase in PHRASES:
            starts.append(before)
            base.add(label)
        labels.add(label)
        freedom.append(FREEDOM[label])
    for names, value in _expressions(text, tags) if tags else ():
        labels |= names
        freedom.append(value)
    return {
        "n_words": max(words.count(b" ") - 1, 0),
        "n_base": len(starts),
        "first_word": starts[0] if starts else None,
        "last_word": starts[-1] if starts else None,
        "base_labels": ",".join(sorted(base)),
        "labels": ",".join(sorted(labels)),
        "score": min(freedom, default=0.0),
    }


def licences(text: str | Column) -> Column:
    """A struct per text: ``n_words``; ``n_base``, ``first_word`` and ``last_word``, the number and
    the first and last place of ``PHRASES`` (places count words from 0; null without any);
    ``base_labels``, the labels of those; ``labels``, with those of further notices and tags; and
    ``score``, how free the strictest of them leaves a reuse (0 without any licence).

    Words are runs of letters and digits, and every letter outside ASCII counts as one. A null
    text counts as empty. Phrases may overlap: ``CC BY-NC`` is both ``cc-by`` and ``cc-by-nc``.
    """

    @F.arrow_udf(SCAN)
    def scanned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _automaton()
        kind = pa.struct([
            *((n, pa.int64()) for n in ("n_words", "n_base", "first_word", "last_word")),
            ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
        ])
        for batch in batches:
            yield pa.array([scan(value.as_py() or b"", automaton) for value in batch], kind)

    column = F.col(text) if isinstance(text, str) else text
    return scanned(column.cast("binary"))
