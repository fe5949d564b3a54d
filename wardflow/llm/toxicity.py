"""Toxicity scores from a weighted finite-state grammar of harmful clauses.

Words are read as classes: insults and threats (each with a weight), targets, negations, words
that report speech. Five small transducers read that stream. Two find harm: every insult, and
threats that have an object, so "kill you" counts and "kill time" doesn't. Three mark harm that is
aimed at somebody, negated or quoted. Composed, they read a clause in one pass. A document's score
depends on the marked harm of its clauses, not on words alone.

The weights come from labelled documents: a word, or the beginning of a word, counts as far as
toxic documents hold it more often than others. A built-in list serves where labels say nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: At most about so many labelled documents are used for training.
SAMPLE_ROWS = 20_000
#: Weight of a listed word that the labelled documents hardly contain.
LISTED = 3.0

# Words of the grammar's classes, in English, German, French and Spanish.
INSULTS = """idiot stupid moron loser scum trash pathetic worthless disgusting clown dumb fool jerk
dummkopf trottel abschaum widerlich wertlos imbécile débile ordure minable crétin
imbécil estúpido basura asqueroso inútil""".split()
THREATS = """kill hurt destroy strangle murder umbringen töten verprügeln tuer détruire frapper
matar destruir golpear""".split()
TARGETS = """you your he she they him her them du dein ihr sie tu toi vous ton votre ils elles tú
usted ustedes ellos ellas""".split()
# Targets that can only be the object of a verb, also of one that follows them.
OBJECTS = "dich dir euch ihn te os".split()
# Words that may stand between a threat and its target.
AMOUNTS = "all both each every one of alle beide tous toutes todos todas a".split()
NEGATIONS = "not no never without nicht kein keine nie ohne pas jamais sans nunca sin".split()
REPORTING = """said says wrote called quoted reported sagte schrieb nannte zitierte disait écrit
cité dijo escribió llamó citó""".split()

_CLAUSE_END = regex.compile(r"[.!?;:\n]")
_WORD = regex.compile(r"[\p{L}\p{M}']+")
_MARKS = ("aimed", "negated", "quoted")
_KINDS = ("insult", "threat", "target", "object", "amount", "negation", "reporting", "other")


def insults() -> dict:
    """The transducer that takes every insult as harm. In all transducers, input is a class of word
    and output a mark or None."""
    return {(0, kind): (0, "harm" if kind == "insult" else None) for kind in _KINDS}


def threats(span: int) -> dict:
    """The transducer that takes a threat as harm if an object stands at most ``span`` words before
    it, or a target right after it. In the second case the target gets the mark ``met``. States
    count the words left since an object; in state -1 a threat waits for its target."""
    table = {}
    for state, kind in product(range(-1, span + 1), _KINDS):
        after, mark = max(state - 1, 0), None
        if kind == "threat":
            after, mark = (0, "harm") if state > 0 else (-1, None)
        elif kind in ("target", "object"):
            after, mark = span if kind == "object" else 0, "met" if state < 0 else None
        elif kind == "amount" and state < 0:
            after = state
        table[state, kind] = (after, mark)
    return table


def within(triggers: tuple[str, ...], span: int, mark: str) -> dict:
    """A transducer that adds ``mark`` to insults and threats at most ``span`` words after one of the
    ``triggers``. Its states count the words left."""
    table = {}
    for left, kind in product(range(span + 1), _KINDS):
        table[left, kind] = (span if kind in triggers else max(left - 1, 0), mark if kind in ("insult", "threat") and left else None)
    return table


def compose(*machines: dict) -> dict:
    """One transducer that does what all ``machines`` do on the same clause: its states are tuples
    of theirs, its output the set of marks."""
    start = (0,) * len(machines)
    table, new = {}, [start]
    while new:
        state = new.pop()
        for kind in _KINDS:
            steps = [m[s, kind] for m, s in zip(machines, state, strict=True)]
            after = tuple(s for s, _ in steps)
            table[state, kind] = (after, frozenset(m for _, m in steps if m))
            if after not in new and (after, _KINDS[0]) not in table:
                new.append(after)
    return table


GRAMMAR = compose(
    insults(),
    threats(3),
    within(("target", "object"), 5, "aimed"),
    within(("negation",), 2, "negated"),
    within(("reporting",), 12, "quoted"),
)
_START = (0,) * 5


@dataclass
class ToxicityModel:
    """Weights of harmful words (and of beginnings of words, which end in ``*``), and of the
    features of a document: a constant, then all harm and its aimed, negated and quoted parts."""

    words: dict[str, float]
    features: np.ndarray

    def reader(self) -> ClauseReader:
        return ClauseReader(self.words)


class ClauseReader:
    """Finds the clauses of a text that hold harm, and runs the grammar over them."""

    def __init__(self, words: dict[str, float]):
        self.whole = {w: x for w, x in words.items() if not w.endswith("*")}
        self.begins = {w[:-1]: x for w, x in words.items() if w.endswith("*")}
        self.lengths = sorted({len(w) for w in self.begins})
        classes = {"target": TARGETS, "object": OBJECTS, "amount": AMOUNTS, "negation": NEGATIONS, "reporting": REPORTING}
        self.kinds = {word: kind for kind, listed in classes.items() for word in listed}
        self.finder = ahocorasick.Automaton()
        for w in {*self.whole, *self.begins}:
            self.finder.add_word(w, len(w))
        if len(self.finder):
            self.finder.make_automaton()

    def weight(self, word: str) -> float:
        """The largest weight that holds for a word."""
        found = [self.begins.get(word[:n], 0.0) for n in self.lengths if n <= len(word)]
        return max([self.whole.get(word, 0.0), *found])

    def kind(self, word: str) -> str:
        """The class of a word that has a weight: forms of listed threats are threats."""
        return "threat" if word.startswith(tuple(THREATS)) else "insult"

    def clause(self, text: str) -> np.ndarray:
        """Harm in one clause: all of it, and what is aimed, negated and quoted."""
        out, state, threat = np.zeros(4), _START, (0.0, frozenset())
        for word in _WORD.findall(text):
            weight = self.weight(word)
            kind = self.kind(word) if weight else self.kinds.get(word, "other")
            state, marks = GRAMMAR[state, kind]
            if kind == "threat":
                threat = weight, marks
            if "met" in marks:
                weight, marks = threat[0], threat[1] | {"aimed"}
            elif "harm" not in marks:
                continue
            out += weight * np.array([1, *(mark in marks for mark in _MARKS)])
        return out

    def features(self, text: str | None) -> np.ndarray:
        """A constant and the logarithms of the harm in all clauses of a text."""
        total, text, done = np.zeros(4), (text or "").lower(), 0
        for last, n in self.finder.iter(text) if len(self.finder) else ():
            first = last - n + 1
            if first < done or first and text[first - 1].isalpha():
                continue
            end = _CLAUSE_END.search(text, last)
            end = end.start() if end else len(text)
            start = done + max((m.end() for m in _CLAUSE_END.finditer(text[done:first])), default=0)
            total += self.clause(text[start:end])
            done = end
        return np.r_[1.0, np.log1p(total)]


def _terms(text: str) -> Column:
    """The different words of a text, and the beginnings (4 to 6 letters) of longer ones."""
    words = F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{M}']+"))
    begins = [F.transform(F.filter(words, lambda w, n=n: F.length(w) > n), lambda w, n=n: F.concat(F.substring(w, 1, n), F.lit("*"))) for n in (4, 5, 6)]
    return F.array_distinct(F.concat(F.filter(words, lambda w: F.length(w) > 2), *begins))


def _chosen(counts: list, listed: set[str], toxic: int, clean: int) -> dict[str, float]:
    """Weights of terms: the listed ones, and those that toxic documents hold far more often.

    Terms are taken from the most telling on. One that only occurs where several others already
    do says nothing new: it is a word of a text that was copied, not an insult.
    """
    lift = lambda r: math.log((r["bad"] + 0.5) / (toxic + 1)) - math.log((r["n"] - r["bad"] + 0.5) / (clean + 1))
    out = {w: LISTED for w in listed} | {r["term"]: max(0.0, lift(r)) for r in counts if r["term"] in listed and r["n"] >= 5}
    covered: dict[int, int] = {}
    for r in sorted(counts, key=lambda r: (-r["bad"] * lift(r), -len(r["term"]), r["term"])):
        if lift(r) < 2.5 or not r["docs"]:
            continue
        fresh = sum(covered.get(d, 0) < 2 for d in r["docs"])
        if fresh >= max(3, 0.04 * len(r["docs"])):
            out[r["term"]] = lift(r)
            for d in r["docs"]:
                covered[d] = covered.get(d, 0) + 1
    return {w: x for w, x in out.items() if x > 0.5}


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the grammar's weights to ``labels`` (doc_id, toxic) of ``docs`` (doc_id, text), using a
    sample of about ``SAMPLE_ROWS`` labelled documents, chosen by a hash of their ids. Rows with
    a null label or text are left out. Without both labels present the built-in list is used."""
    known = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, SAMPLE_ROWS / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("doc_id", F.lit(8)), F.lit(1 << 20)) < int(share * (1 << 20)))
    rows = docs.where("text is not null").select("doc_id", "text").join(known, "doc_id").persist()
    size = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    listed, toxic, clean = {*INSULTS, *THREATS}, size.get(1, 0), size.get(0, 0)
    if not toxic or not clean:
        rows.unpersist()
        return ToxicityModel(dict.fromkeys(listed, LISTED), np.array([-4.0, 3.0, 1.0, -1.0, -1.0]))
    seen = rows.select("doc_id", "toxic", F.explode(_terms("text")).alias("term"))
    n, bad = F.count(F.lit(1)), F.sum("toxic")
    rate = toxic / (toxic + clean)
    telling = (F.col("bad") - rate * F.col("n")) / F.sqrt(rate * (1 - rate) * F.col("n")) >= 7
    counts = seen.groupBy("term").agg(n.alias("n"), bad.alias("bad")).where(telling | F.col("term").isin(sorted(listed)))
    docs_of = seen.where("toxic = 1").join(counts, "term").groupBy("term", "n", "bad").agg(F.collect_set("doc_id").alias("docs"))
    words = _chosen(docs_of.collect(), listed, toxic, clean)
    table = rows.select("toxic", _features(words)("text").alias("x")).collect()
    rows.unpersist()
    x, y = np.array([r["x"] for r in table]), np.array([r["toxic"] for r in table])
    return ToxicityModel(words, _logistic(x, y))


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a small penalty, by Newton's method."""
    w, penalty = np.zeros(x.shape[1]), np.diag([1e-3] + [0.1] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - y) + penalty @ w)
        w = w - step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _features(words: dict[str, float]):
    @F.arrow_udf("array<double>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = ClauseReader(words)
        for texts in batches:
            yield pa.array([reader.features(t.as_py()) for t in texts], pa.list_(pa.float64()))

    return features


def toxicity(text: str | Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of a text of any length; a null text scores as an empty one."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = model.reader()
        for texts in batches:
            x = np.array([reader.features(t.as_py()) for t in texts]).reshape(-1, len(model.features))
            yield pa.array(1 / (1 + np.exp(-np.clip(x @ model.features, -30, 30))))

    return score(text)
