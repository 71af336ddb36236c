"""The Katz model against a plain one with dictionaries, and its probabilities against their sum."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ledgerlint.llm.language_model import GOOD_TURING, Discounts, document_scores, score_texts


def _words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


class PlainModel:
    def __init__(self, texts):
        self.words, self.pairs = Counter(), defaultdict(Counter)
        for text in texts:
            before = ""
            for word in _words(text):
                self.words[word] += 1
                self.pairs[before][word] += 1
                before = word
        self.n = sum(self.words.values())
        self.of_words = self._discount(self.words.values())
        self.of_pairs = self._discount([n for c in self.pairs.values() for n in c.values()])

    @staticmethod
    def _discount(counts):
        having = Counter(counts)
        d = Discounts([having[r] for r in range(GOOD_TURING + 2)], sum(having.values()), sum(r * n for r, n in having.items()))
        return lambda r: float(d.low[r]) if r <= GOOD_TURING else r - d.constant

    def word(self, w):
        if not self.n:
            return 1.0
        return self.of_words(self.words[w]) / self.n if w in self.words else 1 - sum(self.of_words(c) for c in self.words.values()) / self.n

    def after(self, before, w):
        followers = self.pairs.get(before)
        if not followers:
            return self.word(w)
        total = sum(followers.values())
        if w in followers:
            return self.of_pairs(followers[w]) / total
        left = 1 - sum(self.of_pairs(c) for c in followers.values()) / total
        return left / (1 - sum(self.word(v) for v in followers)) * self.word(w)

    def score(self, text):
        words = _words(text)
        return sum(math.log10(self.after(b, w)) for b, w in zip(["", *words], words))


def _corpus(n):
    rng = random.Random(13)
    vocabulary = ["the", "The", "cat", "dög", "sat", "on", "a", "mat", "中文", "x"] + [f"w{k}" for k in range(60)]
    texts = [" ".join(rng.choice(vocabulary[: rng.choice([4, 10, 70])]) for _ in range(rng.randrange(40))) for _ in range(n)]
    return texts + ["", None, " \t\n", "never met before", "the cat\x0bsat\non THE mat", texts[0], texts[0], "w1 " * 5000]


def test_scores_equal_a_plain_model(spark):
    texts = _corpus(150)
    rows = [(k, t, k % 4 != 1) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, l boolean").withColumns({"score": F.lit("clash"), "context": F.lit(0)})
    model = PlainModel([t for _, t, l in rows if l])
    got = {r["doc_id"]: r for r in score_texts(docs, F.col("l")).collect()}
    assert sorted(got) == list(range(len(texts)))
    floor = model.n + 0.5 * (len(model.words) + 1)
    for k, text, _ in rows:
        words = _words(text)
        assert (got[k]["n_tokens"], got[k]["train_tokens"]) == (len(words), model.n)
        assert got[k]["n_known"] == sum(w in model.words for w in words)
        assert math.isclose(got[k]["base_score"], sum(math.log10((model.words[w] + 0.5) / floor) for w in words), rel_tol=1e-9)
        assert math.isclose(got[k]["score"], model.score(text), rel_tol=1e-9), text


def test_probabilities_after_every_context_add_up_to_one():
    model = PlainModel([t for t in _corpus(60)])
    for before in [*list(model.pairs)[:20], "never met before"]:
        assert math.isclose(sum(model.after(before, w) for w in [*model.words, "unknown"]), 1, rel_tol=1e-9)


def test_no_rows_and_no_training_rows(spark):
    kind = "doc_id bigint, text string"
    assert score_texts(spark.createDataFrame([], kind), F.lit(True)).count() == 0
    r = score_texts(spark.createDataFrame([(None, "a b"), (2, None)], kind), F.lit(None).cast("boolean")).collect()
    assert {(x["doc_id"], x["n_tokens"], x["n_known"], x["score"]) for x in r} == {(None, 3, 0, 0.0), (2, 1, 0, 0.0)}


def test_held_out_documents_are_likelier_than_by_single_words(spark, sf_dir):
    rows = document_scores(spark, sf_dir).where("held_out").agg(F.count("*").alias("n"), F.sum("score").alias("s"), F.sum("base_score").alias("b")).first()
    assert rows["n"] > 100 and rows["s"] > 0.9 * rows["b"]
