"""Scoring texts by a Katz backoff model of word pairs, learned from part of the same table.

A word that followed its context in training gets its Good-Turing discounted share of the
context's followers. Any other word gets its own discounted frequency times the context's backoff
weight, and a word that training never met shares what the discounts left over. The backoff weight
divides the mass that a context's discounts free by the mass of the words that never followed it,
so the probabilities after every context add up to one.

Texts are dealt to chunks of limited size. A chunk counts its own words and pairs, and learns only
those corpus counts that differ from its own. Counts travel in lists, many to a row, and are added up by
ranges of their hashes. No count is dropped, however rare the word.
"""

from __future__ import annotations

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.llm.words import mix, text_chunks, word_bounds, word_hashes
from ledgerlint.operators.skew import hot_split_join, shuffle_parts
from ledgerlint.sources.catalog import read_table
from ledgerlint.sources.intermediate import discard, stored

CHUNK_CHARS = 4_000_000
# Counting and scoring each take so many passes, so that the disks hold this part of what is shuffled.
PASSES = 2
# Counts up to this one are discounted by Good-Turing, higher ones by a constant.
GOOD_TURING = 5

_END = np.uint64(0x5851F42D4C957F2D)
_BEGIN = np.uint64(0x14057B7EF767814F)
_PAIR = np.uint64(0x9E3779B97F4A7C15)


class Discounts:
    """What is left of a count after discounting, from how many words or pairs have each count."""

    def __init__(self, having: list[int], kinds: int, total: int) -> None:
        """``having[r]`` is the number of kinds seen ``r`` times, for r up to ``GOOD_TURING + 1``."""
        # Absolute discounting, also where Good-Turing gives no usable estimate for lack of data.
        self.constant = (having[1] + 1) / (having[1] + 2 * having[2] + 2)
        self.low = np.zeros(GOOD_TURING + 1)
        for r in range(1, GOOD_TURING + 1):
            estimate = (r + 1) * having[r + 1] / having[r] if having[r] else 0
            self.low[r] = estimate if self.low[r - 1] < estimate < r else r - self.constant
        freed = sum(having[r] * (r - self.low[r]) for r in range(1, GOOD_TURING + 1))
        self.freed = freed + self.constant * (kinds - sum(having[1 : GOOD_TURING + 1]))
        self.kinds, self.total = kinds, total

    def __call__(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts <= GOOD_TURING, self.low[np.minimum(counts, GOOD_TURING)], counts - self.constant)


def _tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words with an end after every text, each one's context, and where texts start."""
    parts, starts = [], [np.zeros(1, np.int64)]
    for _, _, raw, rows in text_chunks(texts.combine_chunks()):
        begin, stop, first = word_bounds(raw, rows)
        parts.append(np.insert(word_hashes(raw, begin, stop, lower=True), first[1:], _END))
        starts.append(starts[-1][-1] + first[1:] + np.arange(1, len(first)))
    tokens, starts = np.concatenate(parts), np.concatenate(starts)
    contexts = np.roll(tokens, 1)
    contexts[starts[:-1]] = _BEGIN
    return tokens, contexts, starts


def _pairs(contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix(contexts * _PAIR + tokens)


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)).astype(np.int32)), pa.array(values))


def _count(buckets: int, turn: int, group: pa.Table) -> pa.Table:
    """How often each word and pair of a chunk occurs in its training texts, 0 for those only met elsewhere.

    One row per range of hashes, where equal counts stand together. ``turn`` chooses the words and pairs of one pass.
    """
    tokens, contexts, starts = _tokens(group["text"])
    learned = np.repeat(group["learned"].to_numpy(), np.diff(starts))
    tables = []
    for pair, all_keys in ((False, tokens), (True, _pairs(contexts, tokens))):
        due = all_keys % np.uint64(PASSES) == turn
        known, n = np.unique(all_keys[learned & due], return_counts=True)
        other = np.setdiff1d(all_keys[~learned & due], known)
        keys, n = np.concatenate((known, other)), np.concatenate((n, np.zeros(len(other), np.int64)))
        bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
        order = np.lexsort((n, bucket))
        some, first = np.unique(bucket[order], return_index=True)
        tables.append(pa.table({
            "bucket": some, "pair": np.full(len(some), pair), "chunk": np.full(len(some), group["chunk"][0].as_py(), np.int32),
            "keys": _lists(keys[order].view(np.int64), first), "counts": _lists(n[order], first),
        }))
    return pa.concat_tables(tables)


def _add_up(group: pa.Table) -> pa.Table:
    """Tell every chunk the corpus counts that differ from its own, and how many keys have each count.

    ``facts`` holds twice the corpus count, plus one in the first chunk that learned from the key. A row for chunk
    -1 holds the numbers of keys with counts from 1, of all keys with a count, and the sum of counts.
    """
    tables = []
    for pair in (False, True):
        part = group.filter(pa.compute.equal(group["pair"], pair)).combine_chunks()
        if not len(part):
            continue
        keys, n = (part[c].combine_chunks().flatten().to_numpy() for c in ("keys", "counts"))
        chunk = np.repeat(part["chunk"].to_numpy(), pa.compute.list_value_length(part["keys"]).to_numpy())
        order = np.lexsort((chunk, keys))
        keys, n, chunk = keys[order], n[order], chunk[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        total = np.add.reduceat(n, first)
        place = np.arange(len(keys))
        owner = np.minimum.reduceat(np.where(n > 0, place, len(keys)), first)
        of = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(keys))))
        having = np.bincount(np.minimum(total, GOOD_TURING + 2), minlength=GOOD_TURING + 3)[1 : GOOD_TURING + 2]
        facts = 2 * total[of] + (owner[of] == place)
        news = np.flatnonzero(total[of] != n)
        news = news[np.lexsort((facts[news], chunk[news]))]
        some, start = np.unique(chunk[news], return_index=True)
        measured = np.concatenate((having, [(total > 0).sum(), total.sum()])).astype(np.int64)
        tables.append(pa.table({
            "chunk": np.append(some, -1).astype(np.int32), "pair": np.full(len(some) + 1, pair),
            "keys": _lists(keys[news], np.append(start, len(news))),
            "facts": _lists(np.concatenate((facts[news], measured)), np.append(start, len(news))),
        }))
    return pa.concat_tables(tables)


class _Counts:
    """Corpus counts of a chunk's words or pairs: its own, replaced by those it was told."""

    def __init__(self, keys: np.ndarray, learned: np.ndarray, told: pa.Table) -> None:
        own, self.first, n = np.unique(keys[learned], return_index=True, return_counts=True)
        told_keys, facts = (told[c].combine_chunks().flatten().to_numpy() for c in ("keys", "facts"))
        told_keys, told_totals, told_owned = told_keys.view(np.uint64), facts >> 1, facts & 1 == 1
        self.own, self.totals, self.owned = own, n, np.ones(len(own), bool)
        at = np.searchsorted(own, told_keys)
        here = np.append(own, 0)[at] == told_keys
        here &= at < len(own)
        self.totals[at[here]], self.owned[at[here]] = told_totals[here], told_owned[here]
        every = np.concatenate((own, told_keys[~here]))
        order = np.argsort(every, kind="stable")
        self._keys, self._totals = every[order], np.concatenate((self.totals, told_totals[~here]))[order]

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        if not len(self._keys):
            return np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._totals[at], 0)


def _score(words: Discounts, pairs: Discounts, group: pa.Table, told: pa.Table) -> pa.Table:
    """Three kinds of rows: texts with what is known of their scores, contexts to weight, and parts of backoff weights."""
    if not len(group):
        return _SCORED.empty_table()
    tokens, contexts, starts = _tokens(group["text"])
    learned = np.repeat(group["learned"].to_numpy(), np.diff(starts))
    pair_keys = _pairs(contexts, tokens)
    of_words = _Counts(tokens, learned, told.filter(pa.compute.invert(told["pair"])))
    of_pairs = _Counts(pair_keys, learned, told.filter(told["pair"]))

    count = of_words[tokens]
    # Every training text begins and ends once.
    before = np.roll(count, 1)
    before[starts[:-1]] = of_words[np.array([_END])][0]
    with np.errstate(divide="ignore", invalid="ignore"):
        single = np.where(count > 0, words(count), words.freed) / words.total if words.total else np.ones(len(count))
        together = of_pairs[pair_keys]
        # After a known context, a new word still lacks the context's backoff weight.
        score = np.log10(np.where(together > 0, pairs(together), single) / np.maximum(before, 1))
    base = np.log10((count + 0.5) / (words.total + 0.5 * (words.kinds + 1)))
    text = np.repeat(np.arange(len(group)), np.diff(starts))

    def summed(values: np.ndarray) -> np.ndarray:
        return np.bincount(text, values, len(group))

    row = (np.int64(group["chunk"][0].as_py()) << 32) + np.arange(len(group))
    texts = pa.table({
        "row": row, "id": group["id"].cast(pa.string()), "n_tokens": np.diff(starts), "n_known": summed(count > 0).astype(np.int64),
        "base_score": summed(base), "score": summed(score),
    })
    # A context that training never met leaves its words their own frequencies.
    backed_off = (together == 0) & (before > 0)
    open_contexts = pa.table({"row": row[text[backed_off]], "context": contexts[backed_off].view(np.int64)})

    # Every pair of the corpus counts in the one chunk that owns it.
    at = np.flatnonzero(learned)[of_pairs.first[of_pairs.owned]]
    n = of_pairs.totals[of_pairs.owned]
    known, which = np.unique(contexts[at], return_inverse=True)
    parts = pa.table({
        "context": known.view(np.int64),
        "freed": np.bincount(which, n - pairs(n), len(known)), "met": np.bincount(which, single[at], len(known)),
    })
    filled = (pa.table([t[f.name] if f.name in t.column_names else pa.nulls(len(t), f.type) for f in _SCORED], _SCORED) for t in (texts, open_contexts, parts))
    return pa.concat_tables(filled)


_SCORED = pa.schema([
    ("row", pa.int64()), ("id", pa.string()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()),
    ("score", pa.float64()), ("context", pa.int64()), ("freed", pa.float64()), ("met", pa.float64()),
])
_SCORED_DDL = (
    "row bigint, id string, n_tokens bigint, n_known bigint, base_score double, score double, "
    "context bigint, freed double, met double"
)


def _discounts(counts: DataFrame, pair: bool) -> Discounts:
    sums = counts.where((F.col("chunk") == -1) & (F.col("pair") == pair)).select(F.posexplode("facts").alias("k", "n"))
    found = dict(tuple(r) for r in sums.groupBy("k").agg(F.sum("n")).collect())
    *having, kinds, total = (found.get(k, 0) for k in range(GOOD_TURING + 3))
    return Discounts([0, *having], kinds, total)


def score_texts(docs: DataFrame, learned: Column, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text by a model of the texts for which ``learned`` is true.

    Words are runs of anything but white space, A-Z in lower case, and every text has one end, which counts as
    a token; a null text is empty. Returns per row ``id`` under its own name, ``n_tokens``, ``n_known`` (tokens that occur in
    training), ``train_tokens``, ``base_score`` (log10 probability by single words, half a count added to each)
    and ``score`` (log10 probability of the text by the Katz model). Training texts are scored
    by a model that knows them. A null ``learned`` counts as false. Rows that repeat an id are
    scored one by one. With no training text every word has the probability 1. Other columns are not used.
    """
    rows = docs.select(
        F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(learned, F.lit(False)).alias("learned")
    )
    size = rows.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    chunks = max(math.ceil(size / CHUNK_CHARS), shuffle_parts(docs))
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64("id", "text"), F.lit(chunks)).cast("int"))

    def corpus_counts(turn: int) -> DataFrame:
        counts = rows.groupBy("chunk").applyInArrow(
            lambda group: _count(chunks, turn, group), "bucket int, pair boolean, chunk int, keys array<bigint>, counts array<bigint>"
        )
        return counts.groupBy("bucket").applyInArrow(_add_up, "chunk int, pair boolean, keys array<bigint>, facts array<bigint>")

    told = [stored(corpus_counts(turn), "corpus_counts") for turn in range(PASSES)]
    counts = reduce(DataFrame.union, told)
    words, pairs = _discounts(counts, False), _discounts(counts, True)

    parts = []
    for turn in range(PASSES):
        due = F.pmod("chunk", F.lit(PASSES)) == turn
        texts, known = rows.where(due), counts.where(due & (F.col("chunk") >= 0))
        scores = texts.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(partial(_score, words, pairs), _SCORED_DDL)
        parts.append(stored(scores, "text_scores"))
    discard(*told)
    scored = reduce(DataFrame.union, parts)
    # Per occurrence of the context, by which scores are divided already.
    share = F.sum("freed") / (1 - F.sum("met"))
    weights = scored.where("freed is not null").groupBy(F.col("context").alias("of")).agg(F.log10(share).alias("weight"))
    backed_off = scored.where("row is not null and context is not null").select("row", "context")
    weighted = hot_split_join(backed_off, weights, "context", "of").groupBy(F.col("row").alias("of_row")).agg(F.sum("weight").alias("weight"))
    texts = scored.where("n_tokens is not null")
    return texts.join(weighted, texts.row == weighted.of_row, "left").select(
        F.col("id").cast(docs.schema[id].dataType).alias(id), "n_tokens", "n_known", F.lit(words.total).cast("bigint").alias("train_tokens"),
        "base_score", (F.col("score") + F.coalesce("weight", F.lit(0.0))).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability, learned from four fifths of them.

    The fifth that is held out follows from a checksum of the id, which makes it the same in every run.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")

    def held_out() -> Column:
        return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1

    scores = score_texts(docs, ~held_out())
    return scores.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
