"""Quality rules: documents dominated by repeated passages.

Each text is read as a sequence of words (runs of anything but ASCII white space).
A suffix array with its longest common prefixes gives the maximal repeated runs of
words; the union of their places is the repeated part of the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.llm.words import text_chunks, word_bounds, word_hashes
from ledgerlint.session import small_batches
from ledgerlint.sources.catalog import read_table

# Characters counted as symbols rather than prose.
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 10
MIN_REPEAT_WORDS = 5
MAX_REPEATED_PERCENT = 20
MAX_LONGEST_REPEAT = 50

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS)] = True
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat")


def suffix_array(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order of a sequence and the common prefix length of each neighbouring pair.

    Prefix doubling: suffixes are ranked by their first 1, 2, 4, ... values until all
    ranks differ. The ranks of every round then give each common prefix by halving steps.
    """
    n = len(values)
    rank = np.unique(values, return_inverse=True)[1].astype(np.int64)
    rounds, width = [rank], 1
    while width < n:
        following = np.zeros(n, np.int64)
        following[: n - width] = rank[width:] + 1
        key = rank * (n + 1) + following
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate(([0], np.cumsum(key[1:] != key[:-1])))
        rounds.append(rank)
        width *= 2
        if rank[order[-1]] == n - 1:
            break
    order = np.argsort(rank, kind="stable")
    left, right = order[:-1].copy(), order[1:].copy()
    common = np.zeros(max(n - 1, 0), np.int64)
    for level in range(len(rounds) - 1, -1, -1):
        step, ranks = 1 << level, rounds[level]
        # A rank stands for `step` values only where that many are left.
        fits = np.flatnonzero(np.maximum(left, right) + step <= n)
        same = fits[ranks[left[fits]] == ranks[right[fits]]]
        common[same] += step
        left[same] += step
        right[same] += step
    return order, common


def repeated_words(words: np.ndarray, shortest: int = MIN_REPEAT_WORDS) -> tuple[int, int]:
    """How many words lie in runs of at least ``shortest`` words that occur twice or more,
    and the length of the longest such run (0 without one). Occurrences may overlap."""
    if len(words) <= shortest:
        return 0, 0
    order, common = suffix_array(words)
    longest = int(common.max())
    if longest < shortest:
        return 0, 0
    reach = np.zeros(len(words), np.int64)
    np.maximum.at(reach, order[:-1], common)
    np.maximum.at(reach, order[1:], common)
    starts = np.flatnonzero(reach >= shortest)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + reach[starts], -1)
    return int(np.count_nonzero(np.cumsum(edges[:-1]))), longest


def measure_texts(texts: pa.Array) -> pa.Array:
    """The measures of every text; null counts as empty, and an empty text has only zeros."""
    rows: list[tuple[int, ...]] = []
    for _, _, raw, starts in text_chunks(texts):
        begin, stop, first = word_bounds(raw, starts)
        hashes = word_hashes(raw, begin, stop, lower=False)
        letters = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
        symbols = np.concatenate(([0], np.cumsum(_IS_SYMBOL[raw])))
        in_words = np.concatenate(([0], np.cumsum(letters[stop] - letters[begin])))
        for k, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
            lines = [x for x in raw[starts[k] : starts[k + 1]].tobytes().split(b"\n") if x.strip()]
            words = hashes[a:b]
            # Without two equal words there is nothing to order.
            repeated = repeated_words(words) if _has_repeat(words) else (0, 0)
            rows.append((
                int(b - a),
                int(in_words[b] - in_words[a]),
                int(symbols[starts[k + 1]] - symbols[starts[k]]),
                len(lines) - len(set(lines)),
                *repeated,
            ))
    columns = np.array(rows, np.int64).reshape(-1, len(_MEASURES)).T
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=list(_MEASURES))


def _has_repeat(words: np.ndarray) -> bool:
    """Whether some run of the shortest length occurs twice (by hash)."""
    n = len(words) - MIN_REPEAT_WORDS + 1
    if n < 2:
        return False
    run = np.zeros(n, np.uint64)
    for k in range(MIN_REPEAT_WORDS):
        run = run * np.uint64(0x9E3779B97F4A7C15) + words[k : k + n]
    run.sort()
    return bool((run[1:] == run[:-1]).any())


def repetition_measures(text: Column) -> Column:
    """A struct of measures for a text column, computed in Arrow batches."""
    kind = "struct<" + ",".join(f"{name}:bigint" for name in _MEASURES) + ">"
    return F.arrow_udf(measure_texts, kind)(text)


def judge_repetition(
    docs: DataFrame, text: str = "text", longest_repeat: int = MAX_LONGEST_REPEAT
) -> DataFrame:
    """Add a struct column ``quality`` with every measure and the two verdicts.

    ``base_failed``: fewer than ten words, or over a fifth of the words in repeated runs.
    ``kept``: neither that nor a single repeat of more than ``longest_repeat`` words.
    All other columns pass through; an input column named ``quality`` is replaced.
    """
    small_batches(docs.sparkSession)
    measured = docs.withColumn("quality", repetition_measures(F.col(text)))
    m = F.col("quality")
    failed = (m.n_words < MIN_WORDS) | (
        100 * m.n_repeat_words > MAX_REPEATED_PERCENT * m.n_words
    )
    return measured.withColumn(
        "quality",
        m.withField("base_failed", failed).withField(
            "kept", ~failed & (m.longest_repeat <= longest_repeat)
        ),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures and verdicts of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return judge_repetition(docs).select("doc_id", "quality.*")
