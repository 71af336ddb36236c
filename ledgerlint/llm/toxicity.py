"""Toxicity: find abusive terms, misspelled ones too, and judge them by the words around them.

The terms are learned from labelled documents: whole words that occur far more often in toxic
texts. They form a trie, which is walked together with a Levenshtein automaton, so one pass over
a word finds every term within the allowed edits, inflected ones too. A term between quotation marks or
beside a reporting word counts less than one thrown at a reader.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlint.sources.intermediate import stored
from ledgerlint.sources.catalog import read_table

# Labelled documents to learn from, at most; taken by a hash of their id.
TRAINING_ROWS = 10_000
LEXICON_TERMS = 500
# How unlikely a term's spread over the labels must be by chance, as a natural logarithm.
EVIDENCE = 9.0
# What may follow a term of at least so many letters: English, German, French and Spanish inflections.
STEM_LETTERS = 3
ENDINGS = frozenset("s es 's ’s ed ing er ers est ly y ish e en em ern in innen n x a o as os".split())
# Terms from this length on may be misspelled by one edit.
FUZZY_LETTERS = 5
MISSPELLED = 0.7
WINDOW = 8
QUOTED, ADDRESSED = 0.3, 1.25
QUOTES = "\"“”„«»‹›"
REPORTING = frozenset("said says called wrote quote quoted word term sagte nannte wort dit écrit mot dijo llamó palabra".split())
READER = frozenset("you your you're du dein dich vous votre tu toi tú te usted".split())
THRESHOLD = 0.3
_MARKS = QUOTES + "'’.,;:!?()[]{}<>|*#$%&-_/\\"
_MEASURES = ("strongest", "total", "share")


@dataclass(eq=False)
class _Node:
    children: dict[str, _Node] = field(default_factory=dict)
    term: str | None = None
    fuzzy: bool = False


class Lexicon:
    """A trie of terms, each with a weight, that tolerates one edit in long terms.

    ``ordinary`` words look like misspelled terms but are none.
    """

    def __init__(self, weights: dict[str, float], ordinary: frozenset[str] = frozenset()) -> None:
        self.weights = weights
        self.ordinary = ordinary
        self.root = _Node()
        for term in weights:
            path = [self.root]
            for letter in term:
                path.append(path[-1].children.setdefault(letter, _Node()))
            path[-1].term = term
            if len(term) >= FUZZY_LETTERS:
                for node in path:
                    node.fuzzy = True
        # States of the automaton so far: what each stands for, where letters lead, what ends there.
        self.numbers: dict[frozenset, int] = {}
        self.meaning: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.exact: list[str | None] = []
        self.misspelled: list[str | None] = []
        self.dead = self._number(frozenset())
        self.start = self._number(self._closed({(self.root, 0)}))

    @staticmethod
    def _closed(places: set[tuple[_Node, int]]) -> frozenset:
        """Add what is reached by leaving out one letter of a term."""
        skipped = {(c, 1) for node, edits in places if not edits for c in node.children.values() if c.fuzzy}
        return frozenset(places | skipped)

    def _number(self, places: frozenset) -> int:
        """The state that stands for these places in the trie, each with the edits made so far."""
        if places not in self.numbers:
            self.numbers[places] = len(self.meaning)
            self.meaning.append(places)
            self.steps.append({})
            ended = [(n.term, edits) for n, edits in places if n.term and (not edits or len(n.term) >= FUZZY_LETTERS)]
            for edits, best in ((0, self.exact), (1, self.misspelled)):
                best.append(max((t for t, e in ended if e == edits), key=self.weights.__getitem__, default=None))
        return self.numbers[places]

    def _step(self, state: int, letter: str) -> int:
        """Read a letter: it may match, replace another, or be one too many."""
        following: set[tuple[_Node, int]] = set()
        for node, edits in self.meaning[state]:
            if letter in node.children:
                following.add((node.children[letter], edits))
            if not edits and node.fuzzy:
                following.add((node, 1))
                following.update((c, 1) for c in node.children.values() if c.fuzzy)
        self.steps[state][letter] = self._number(self._closed(following))
        return self.steps[state][letter]

    def find(self, word: str) -> tuple[str, float] | None:
        """The heaviest term that the word is, inflects or misspells, and its weight."""
        state, found = self.start, []
        for at, letter in enumerate(word, 1):
            following = self.steps[state].get(letter)
            state = self._step(state, letter) if following is None else following
            if state == self.dead:
                break
            exact, misspelled = self.exact[state], self.misspelled[state]
            if not (exact or misspelled) or (at < len(word) and (at < STEM_LETTERS or word[at:] not in ENDINGS)):
                continue
            if exact:
                found.append((self.weights[exact], exact))
            if misspelled and word not in self.ordinary:
                found.append((self.weights[misspelled] * MISSPELLED, misspelled))
        return max(found)[::-1] if found else None


def _context(words: list[str], at: int) -> float:
    """How far a term counts, by the words around it."""
    before, after = words[max(at - WINDOW, 0) : at + 1], words[at : at + WINDOW + 1]
    opened = any(w[0] in QUOTES for w in before)
    closed = any(w.rstrip(".,;:!?")[-1:] in QUOTES and w.rstrip(".,;:!?") for w in after)
    near = {w.strip(_MARKS) for w in before + after}
    if (opened and closed) or near & REPORTING:
        return QUOTED
    return ADDRESSED if near & READER else 1.0


def _term_measures(weights: dict[str, float], ordinary: frozenset[str]):
    lexicon: list[Lexicon] = []
    known: dict[str, tuple[str, float] | None] = {}
    hits: set[str] = set()

    def measure(texts: pa.Array) -> pa.Array:
        if not lexicon:
            lexicon.append(Lexicon(weights, ordinary))
        rows = []
        for text in texts:
            words = (text.as_py() or "").lower().split()
            distinct = set(words)
            if len(known) > 1_000_000:
                known.clear()
                hits.clear()
            for word in distinct:
                if word in known:
                    continue
                known[word] = lexicon[0].find(word.strip(_MARKS))
                if known[word]:
                    hits.add(word)
            scores, terms = [], []
            if not hits.isdisjoint(distinct):
                for at, word in enumerate(words):
                    if word in hits:
                        term, weight = known[word]
                        scores.append(weight * _context(words, at))
                        terms.append(term)
            total = sum(scores)
            rows.append((max(scores, default=0.0), total, 100 * total / max(len(words), 20), sorted(set(terms))))
        columns = list(zip(*rows, strict=True)) if rows else [()] * 4
        return pa.StructArray.from_arrays(
            [*(pa.array(c, pa.float64()) for c in columns[:3]), pa.array(columns[3], pa.list_(pa.string()))],
            names=[*_MEASURES, "terms"],
        )

    return F.arrow_udf(measure, "struct<strongest:double,total:double,share:double,terms:array<string>>")


def _words(texts: pa.Array) -> pa.Array:
    """The distinct words of each text; a single letter insults nobody."""
    words = ({w.strip(_MARKS) for w in (text.as_py() or "").lower().split()} for text in texts)
    return pa.array([[w for w in some if len(w) > 1] for some in words], pa.list_(pa.string()))


def _stems(words: pa.Array) -> pa.Array:
    """Each word and what is left of it without an ending."""
    out = []
    for word in words.to_pylist():
        out.append([word, *(word[:k] for k in range(max(STEM_LETTERS, len(word) - 5), len(word)) if word[k:] in ENDINGS)])
    return pa.array(out, pa.list_(pa.string()))


def _marking(words: DataFrame, rate: float) -> DataFrame:
    """Of ``words (term, bad, n)`` those that mark toxic texts, with ``evidence`` and ``odds``."""
    good = F.col("n") - F.col("bad")
    evidence = F.col("bad") * F.log(F.col("bad") / (F.col("n") * rate)) + F.when(
        good > 0, good * F.log(good / (F.col("n") * (1 - rate)))
    ).otherwise(0)
    odds = F.log((F.col("bad") + 0.5) / (good + 0.5) * (1 - rate) / rate)
    likelier = words.where(F.col("bad") > rate * F.col("n"))
    return likelier.select("term", evidence.alias("evidence"), odds.alias("odds")).where(F.col("evidence") > EVIDENCE)


def learn_terms(training: DataFrame) -> tuple[dict[str, float], frozenset[str]]:
    """Words that mark toxic texts, with the logarithm of how much likelier they are there.

    ``training`` has ``text`` and ``toxic`` (0 or 1). Words too rare to tell are counted together
    with others of the same stem. Also returns the ordinary words one edit away from a term.
    """
    counts = training.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")).first()
    if not counts["toxic"] or counts["toxic"] == counts["all"]:
        return {}, frozenset()
    rate = counts["toxic"] / counts["all"]
    words = training.select("toxic", F.explode(F.arrow_udf(_words, "array<string>")("text")).alias("term"))
    words = stored(words.groupBy("term").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")), "toxic_terms")
    whole = stored(_marking(words, rate), "toxic_terms")
    rare = words.join(whole, "term", "left_anti").withColumn("term", F.explode(F.arrow_udf(_stems, "array<string>")("term")))
    stems = _marking(rare.groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n")), rate)
    top = whole.union(stems.join(whole, "term", "left_anti"))
    top = top.orderBy(F.desc("evidence"), F.desc(F.length("term")), "term").limit(LEXICON_TERMS).collect()
    terms = {term: odds for term, _, odds in top}

    lexicon: list[Lexicon] = []

    def resembles(some: pa.Array) -> pa.Array:
        if not lexicon:
            lexicon.append(Lexicon(terms))
        return pa.array([lexicon[0].find(word) is not None for word in some.to_pylist()], pa.bool_())

    ordinary = words.where(F.col("bad") <= rate * F.col("n")).where(F.arrow_udf(resembles, "boolean")("term"))
    return terms, frozenset(r["term"] for r in ordinary.select("term").collect())


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression, the last one constant, by Newton's method with a small penalty."""
    x = np.column_stack((x, np.ones(len(x))))
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - 0.1 * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(x.shape[1])
        weights += np.linalg.solve(curve, slope)
    return weights


@dataclass
class ToxicityModel:
    terms: dict[str, float]
    ordinary: frozenset[str]
    weights: list[float]

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add a struct ``toxicity (score, terms)``; every text gets a score, null counts as empty."""
        docs = docs.withColumn("toxicity", _term_measures(self.terms, self.ordinary)(text))
        m = F.col("toxicity")
        linear = sum((F.log1p(m[name]) * w for name, w in zip(_MEASURES, self.weights)), F.lit(self.weights[-1]))
        return docs.withColumn("toxicity", F.struct((1 / (1 + F.exp(-linear))).alias("score"), m.terms.alias("terms")))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from documents ``(doc_id, text)`` and ``labels (doc_id, toxic)``.

    Null labels are left out. Without both kinds of labels no term is learned and every text
    scores the same.
    """
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    # The sample's size is fixed, so it may go to every task.
    training = stored(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic"), "training")
    terms, ordinary = learn_terms(training)
    rows = training.select(_term_measures(terms, ordinary)("text").alias("m"), "toxic").select(*(f"m.{c}" for c in _MEASURES), "toxic")
    rows = np.array(rows.limit(2 * TRAINING_ROWS).collect(), float).reshape(-1, 4)
    return ToxicityModel(terms, ordinary, _logistic(np.log1p(rows[:, :3]), rows[:, 3]).tolist())


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a quarter of the ids is held out, so its labels can test the scores."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    score = F.col("toxicity.score")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), (score >= THRESHOLD).cast("int").alias("predicted"), "toxicity.terms"
    )
