"""Line dedup: drop lines that repeat an earlier line, up to a few edited characters or words.

Lines within ``MAX_EDITS`` edits of each other agree in at least one of ``MAX_EDITS + 1``
segments, which then stands at almost the same place in both. Every line is therefore listed
under its own segments and under the substrings that could match a segment of a line of its
length or a little less.

Long lines may also differ in one word of ``WORDS_AN_EDIT``. An edited word changes at most ``RUN``
runs of ``RUN`` words. Of two such lines' distinct runs, in any order that is the same for all lines,
the first common one therefore stands among the first ``RUN * edits + 1`` of both, and only these are
listed. Rare runs come first, so that a passage shared by many different lines does not bring them
together. Lines that meet are compared by edit distance.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.operators.skew import shuffle_parts
from ledgerlint.session import small_batches
from ledgerlint.sources.intermediate import discard, stored
from ledgerlint.llm.words import code_hashes, mix, span_hashes, text_chunks, value_prefix_hashes
from ledgerlint.sources.catalog import read_table

MAX_EDITS = 2
# Shorter lines (list items, names, numbers) are too alike to tell edited copies from; only equal ones go.
MIN_CHARS = 20
# Lines from this length on may have one edited word in so many.
LONG_CHARS = 60
WORDS_AN_EDIT = 10
# From here on scripts are written without spaces, and each character counts as a word.
_UNSPACED = 0x2E80
# Two edited characters touch at most four words, which a line of this many words may differ in.
BY_WORDS_ONLY = 50
_WORD = re.compile("[\u2e80-\U0010ffff]|[^\t-\r \u2e80-\U0010ffff]+")
# Words in a run. The more there are, the fewer different lines share one by chance; with over five, the shortest lines that
# may differ in a word would have too few runs.
RUN = 5
_PLACE = np.array([0x9FB21C651E98DF25, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3], np.uint64)
# Runs are counted in so many slots, which tells the common ones from the rest.
SLOTS = 1 << 20
_LINE_FEED = 10
# Short lines of only white space and ASCII marks, such as blank lines, rules and closing brackets, are layout and stay.
_IS_TEXT = np.array([chr(c).isalnum() for c in range(128)] + [True])
# Keys that one task compares with each other.
KEYS_AT_ONCE = 1_000_000
# Pairs of lines that one task compares, which takes about a second.
PAIRS_AT_ONCE = 4_000
_MEASURES = ("n", "parity", "words", "word_parity")
# The parities of a line's words in 256 bins: finer, for long lines that may differ in many words.
_FINE = ("fine_0", "fine_1", "fine_2", "fine_3")
_ROW = np.uint64(0x9E3779B97F4A7C15)


def _lines(texts: pa.Array, least: int = 1) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of texts as code points, with the row of each line of ``least`` characters or more, its number in its text, start and end."""
    for first, _, raw, starts in text_chunks(texts):
        characters = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
        codes = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), np.uint32)
        rows = characters[starts]
        feeds = np.flatnonzero(codes == _LINE_FEED)
        begin = np.sort(np.concatenate((rows[:-1], feeds + 1)), kind="stable")
        # A line ends at the next line feed or at the end of its text.
        owner = np.searchsorted(rows[:-1], begin, "right") - 1
        own_feeds = np.searchsorted(feeds, begin)
        stop = np.minimum(np.append(feeds, len(codes))[own_feeds], rows[owner + 1])
        number = own_feeds - np.searchsorted(feeds, rows[owner])
        letters = np.concatenate(([0], np.cumsum(_IS_TEXT[np.minimum(codes, 128)])))
        long = (stop - begin >= least) & ((stop - begin >= MIN_CHARS) | (letters[stop] > letters[begin]))
        yield codes, first + owner[long], number[long], begin[long], stop[long]


def _identity(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(2)).astype(np.int64)


def _words(codes: np.ndarray, prefix: np.ndarray, begin: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hashes of all words, and the first word of each line and the one past its last."""
    inside = np.append((codes != 32) & ((codes < 9) | (codes > 13)), False)
    single = np.append(codes >= _UNSPACED, False)
    first = inside.copy()
    first[1:] &= ~inside[:-1] | single[1:] | single[:-1]
    edges = np.concatenate((begin, stop))
    first[edges] = inside[edges]
    last = inside[:-1] & (~inside[1:] | first[1:])
    starts = np.flatnonzero(first)
    return span_hashes(prefix, starts, np.flatnonzero(last) + 1), np.searchsorted(starts, begin), np.searchsorted(starts, stop)


def _odd_bins(hashes: np.ndarray, quarter: int | None = None) -> np.ndarray:
    """Running parities of values in 64 bins, from which two entries give those of any span.

    With ``quarter``, only one in four values counts.
    """
    bits = np.left_shift(np.uint64(1), hashes >> np.uint64(58))
    if quarter is not None:
        bits *= (hashes >> np.uint64(56)) % np.uint64(4) == quarter
    return np.concatenate((np.zeros(1, np.uint64), np.bitwise_xor.accumulate(bits)))


def _run_hashes(words: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
    """Hashes of the runs of words that begin at these places, or at all."""
    at = np.arange(max(len(words) - RUN + 1, 0)) if at is None else at
    return mix(sum((words[at + k] * _PLACE[k] for k in range(RUN)), np.zeros(len(at), np.uint64)))


def _slot(runs: np.ndarray) -> np.ndarray:
    return (runs % np.uint64(SLOTS)).astype(np.int64)


def _list_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where each line stands, with its length and the parity of its characters in 64 bins, and the same of its words.

    At the end follow rows without a document: slots of runs that are common in the task's texts as ``number``,
    and their counts as ``hash``.
    """
    counts, waiting = np.zeros(SLOTS, np.int64), []
    kind = None
    for batch in batches:
        kind = batch.schema.field("doc_id").type
        for codes, rows, numbers, begin, stop in _lines(batch["text"]):
            odd, prefix = _odd_bins(code_hashes(codes)), value_prefix_hashes(codes)
            words, first, end = _words(codes, prefix, begin, stop)
            odd_words = _odd_bins(words)
            fine = [_odd_bins(words, quarter) for quarter in range(len(_FINE))]
            waiting.append(_slot(_run_hashes(words)))
            if sum(map(len, waiting)) > SLOTS:
                counts += np.bincount(np.concatenate(waiting), minlength=SLOTS)
                waiting = []
            yield pa.record_batch(
                [
                    batch["doc_id"].take(pa.array(rows)),
                    pa.array(numbers),
                    pa.array(_identity(span_hashes(prefix, begin, stop))),
                    pa.array(stop - begin),
                    pa.array((odd[stop] ^ odd[begin]).view(np.int64)),
                    pa.array(end - first),
                    pa.array((odd_words[end] ^ odd_words[first]).view(np.int64)),
                    *(pa.array((f[end] ^ f[first]).view(np.int64)) for f in fine),
                ],
                names=["doc_id", "number", "hash", *_MEASURES, *_FINE],
            )
    if kind is not None:
        counts += np.bincount(np.concatenate([np.zeros(0, np.int64), *waiting]), minlength=SLOTS)
        common = np.flatnonzero(counts > 8 + 2 * counts.mean())
        others = [pa.nulls(len(common), pa.int64())] * len((*_MEASURES, *_FINE))
        yield pa.record_batch(
            [pa.nulls(len(common), kind), pa.array(common), pa.array(counts[common]), *others],
            names=["doc_id", "number", "hash", *_MEASURES, *_FINE],
        )


def _levels(counted: DataFrame) -> np.ndarray:
    """For each slot the power of two below its count, 0 if its runs are rare. One row per slot reaches the driver at most."""
    found = counted.groupBy("number").agg(F.sum("hash").alias("n")).toArrow()
    levels = np.zeros(SLOTS, np.uint8)
    levels[found["number"].to_numpy()] = np.log2(found["n"].to_numpy())
    return levels


def _segments(length: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of segment ``k`` in lines of these lengths."""
    return length * k // (MAX_EDITS + 1), length * (k + 1) // (MAX_EDITS + 1)


def probes() -> Iterator[tuple[int, int, int]]:
    """All ``(shorter by, segment, shift)`` under which a line may find a partner.

    If ``k`` segments to the left differ, they hold at least ``k`` edits, so a match is shifted
    by at most ``k``; the segments to its right bound the shift from the other side.
    """
    for shorter in range(MAX_EDITS + 1):
        for k in range(MAX_EDITS + 1):
            right = MAX_EDITS - k
            for shift in range(max(-k, shorter - right), min(k, shorter + right) + 1):
                yield shorter, k, shift


def _word_runs(words: np.ndarray, first: np.ndarray, end: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rarest runs of words, to list each line under, and the line's place in ``first``."""
    n = np.maximum(end - first - RUN + 1, 0)
    owner = np.repeat(np.arange(len(n)), n)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n) + first[owner]
    keys = _run_hashes(words, at)
    # One number holds the line, how common the run is, and as much of its hash as fits.
    spare = np.uint64(58 - len(n).bit_length())
    place = (owner.astype(np.uint64) << np.uint64(6) | levels[_slot(keys)]) << spare
    order = np.argsort(place | keys >> (np.uint64(64) - spare))
    keys, owner = keys[order], owner[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    keys, owner = keys[new], owner[new]
    rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
    listed = rank <= RUN * ((end - first)[owner] // WORDS_AN_EDIT)
    return keys[listed], owner[listed]


def _lists(buckets: int, keys: list[np.ndarray], members: list[np.ndarray]) -> pa.RecordBatch:
    """One row per range of keys, with all of its keys and members."""
    key, member = np.concatenate(keys), np.concatenate(members)
    bucket = ((key >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    some, first = np.unique(bucket[order], return_index=True)
    ends = pa.array(np.append(first, len(order)).astype(np.int32))
    lists = (pa.ListArray.from_arrays(ends, pa.array(v[order])) for v in (key.view(np.int64), member))
    return pa.record_batch([pa.array(some), *lists], ["bucket", "keys", "members"])


def _list_segments(buckets: int, levels: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys and members of every distinct line a task meets, some hundred thousand at once.

    ``member`` is twice the line's identity, plus one where the key is the line's own segment or words.
    """
    seen = np.zeros(0, np.int64)
    keys, members = [], []
    for batch in batches:
        for codes, _, _, begin, stop in _lines(batch.column(0), MIN_CHARS):
            prefix = value_prefix_hashes(codes)
            lines, at = np.unique(_identity(span_hashes(prefix, begin, stop)), return_index=True)
            new = np.append(seen, 0)[np.searchsorted(seen, lines)] != lines
            new |= lines > seen.max(initial=-1)
            # Two sorted runs are merged, not sorted anew.
            seen = np.sort(np.concatenate((seen, lines[new])), kind="stable")
            lines, begin, stop = lines[new], begin[at[new]], stop[at[new]]
            words, first, end = _words(codes, prefix, begin, stop)
            # In longer lines edited characters are edited words within the limit, and found by those.
            short = end - first < BY_WORDS_ONLY
            for shorter, k, shift in probes():
                length = stop - begin - shorter
                a, b = _segments(length, k)
                inside = (a + shift >= 0) & (b + shift <= stop - begin) & short
                place = (length * (MAX_EDITS + 1) + k).astype(np.uint64)
                keys.append(mix(span_hashes(prefix, (begin + a + shift)[inside], (begin + b + shift)[inside]) + place[inside] * _ROW))
                members.append(2 * lines[inside] + int(shorter == 0 and shift == 0))
            long = (stop - begin >= LONG_CHARS) & (end - first >= WORDS_AN_EDIT)
            found, owner = _word_runs(words, first[long], end[long], levels)
            keys.append(found)
            members.append(2 * lines[long][owner] + 1)
            if sum(map(len, keys)) > 500_000:
                yield _lists(buckets, keys, members)
                keys, members = [], []
    if keys:
        yield _lists(buckets, keys, members)


def _shared(group: pa.Table) -> pa.Table:
    """The lists of one range of keys that hold several lines, each line once.

    Close lines share many keys. Each list is named after its members, so that equal ones can be told and only one is left.
    """
    keys, members = (group[c].combine_chunks().flatten().to_numpy() for c in ("keys", "members"))
    order = np.lexsort((members, keys))
    keys, members = keys[order], members[order]
    lines = members >> 1
    changes = keys[1:] != keys[:-1]
    # A line's own segment sorts after its others.
    last = np.append(changes | (lines[1:] != lines[:-1]), True)
    keys, lines, own = keys[last], lines[last], members[last] & 1 == 1
    changes = keys[1:] != keys[:-1]
    several = ~(np.append(True, changes) & np.append(changes, True))
    keys, lines, own = keys[several], lines[several], own[several]
    if not len(keys):
        return pa.table({"key": keys, "line": lines, "own": own})
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(np.append(starts, len(keys)))
    names = mix(np.add.reduceat(mix(2 * lines.view(np.uint64) + own), starts) + sizes.astype(np.uint64))
    first = np.zeros(len(starts), bool)
    first[np.unique(names, return_index=True)[1]] = True
    once = np.repeat(first, sizes)
    return pa.table({"key": np.repeat(names, sizes)[once].view(np.int64), "line": lines[once], "own": own[once]})


def within_edits(first: list[np.ndarray], second: list[np.ndarray], most: int = MAX_EDITS) -> np.ndarray:
    """Whether the two sequences of each pair differ by at most ``most`` edits.

    All pairs advance together. Each keeps a band of ``2 * most + 1`` cells of its distance
    table in the bits of one word, and counts the cost along the diagonal that ends at both ends.
    """
    swap = [len(a) < len(b) for a, b in zip(first, second, strict=True)]
    x = [b if s else a for a, b, s in zip(first, second, swap, strict=True)]
    y = [a if s else b for a, b, s in zip(first, second, swap, strict=True)]
    n_x, n_y = np.array([len(a) for a in x]), np.array([len(b) for b in y])
    distance = n_x - n_y
    live = np.flatnonzero(distance <= most)
    width = 2 * most + 1
    every, one = np.uint64((1 << width) - 1), np.uint64(1)
    long, wide = int(n_y[live].max(initial=0)), int(n_x[live].max(initial=0))
    # Padding differs between the two sides, so it never matches.
    table_x = np.full((max(wide, long) + width, len(live)), 0xFFFFFFFF, np.uint32)
    table_y = np.full((long, len(live)), 0xFFFFFFFE, np.uint32)
    for c, k in enumerate(live):
        table_x[most : most + n_x[k], c] = x[k]
        table_y[: n_y[k], c] = y[k]
    up = np.full(len(live), ((1 << (most + 1)) - 1) << most, np.uint64)  # below row 0, one more per row
    down = np.zeros(len(live), np.uint64)
    diagonal = (distance[live] + most).astype(np.uint64)
    ends, cost = n_y[live], distance[live].copy()
    columns = np.arange(len(live))
    for j in range(long):
        going = (ends > j) & (cost <= most)
        if not going.all():
            distance[live[columns[~going]]] = cost[~going]
            columns, up, down, diagonal, ends, cost = (v[going] for v in (columns, up, down, diagonal, ends, cost))
            if not len(columns):
                break
        # Bit k of the band stands for the row k - most below this column's own.
        same = np.zeros(len(columns), np.uint64)
        letter = table_y[j, columns]
        for k in range(width):
            same |= (table_x[j + k, columns] == letter).astype(np.uint64) << np.uint64(k)
        flat = ((((same & up) + up) ^ up) | same | down) & every
        right_up = (down | ~(flat | up)) & every
        right_down = flat & up
        lower = flat >> one
        up, down = (right_down | ~(lower | right_up)) & every, lower & right_up
        cost = cost + ((flat >> diagonal) & one == 0)
    distance[live[columns]] = cost
    return distance <= most


def _in_parts(a: list[np.ndarray], b: list[np.ndarray], most: int) -> np.ndarray:
    """:func:`within_edits` for pairs of like length together, some million items at once."""
    order = np.argsort([len(x) for x in a], kind="stable")
    out = np.zeros(len(a), bool)
    start = 0
    while start < len(order):
        stop = start + 1
        while stop < len(order) and (stop - start) * len(a[order[stop]]) < 1_000_000:
            stop += 1
        part = order[start:stop]
        out[part] = within_edits([a[k] for k in part], [b[k] for k in part], most)
        start = stop
    return out


def within_wide_band(a: np.ndarray, b: np.ndarray, most: int) -> bool:
    """:func:`within_edits` for one pair and any number of edits, with the band in one long integer."""
    x, y = (a, b) if len(a) >= len(b) else (b, a)
    cost = len(x) - len(y)
    places: dict[int, int] = {}
    for k, item in enumerate(x.tolist()):
        places[item] = places.get(item, 0) | 1 << k
    every, diagonal = (1 << (2 * most + 1)) - 1, cost + most
    up, down = ((1 << (most + 1)) - 1) << most, 0
    for j, item in enumerate(y.tolist()):
        if cost > most:
            return False
        at = places.get(item, 0)
        same = (at >> (j - most) if j >= most else at << (most - j)) & every
        flat = ((((same & up) + up) ^ up) | same | down) & every
        right_up, right_down = (down | ~(flat | up)) & every, flat & up
        lower = flat >> 1
        up, down = (right_down | ~(lower | right_up)) & every, lower & right_up
        cost += not flat >> diagonal & 1
    return cost <= most


def _within_words(first: pa.Array, second: pa.Array) -> np.ndarray:
    """Whether two lines differ in at most one word of ``WORDS_AN_EDIT``; never where one is null."""
    out = np.zeros(len(first), bool)
    numbers: dict[str, int] = {}
    by_edits: dict[int, list[tuple[int, np.ndarray, np.ndarray]]] = {}
    for k, texts in enumerate(zip(first.to_pylist(), second.to_pylist(), strict=True)):
        if None in texts:
            continue
        b, a = sorted((_WORD.findall(t) for t in texts), key=len)
        most = len(b) // WORDS_AN_EDIT
        # Every word that only the longer line holds costs an edit, wherever it stands.
        if most and (Counter(a) - Counter(b)).total() <= most:
            by_edits.setdefault(most, []).append((k, *(np.array([numbers.setdefault(w, len(numbers)) for w in v], np.uint32) for v in (a, b))))
    for most, pairs in by_edits.items():
        at, a, b = (list(side) for side in zip(*pairs, strict=True))
        # Side by side pays for many pairs only, and a band of more cells does not fit one word.
        out[at] = _in_parts(a, b, most) if most < 32 and len(at) > 8 * most + 20 else [within_wide_band(v, w, most) for v, w in zip(a, b, strict=True)]
    return out


def _close_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        close = batch["close"].to_numpy(zero_copy_only=False) | _within_words(batch["x"], batch["y"])
        yield batch.select(["a", "b"]).filter(pa.array(close))


def _may_be_close(a: str, b: str) -> F.Column:
    """An edit changes the length by at most one, and the parity of at most two characters or words."""
    x, y = F.col(a), F.col(b)
    characters = (F.abs(x.n - y.n) <= MAX_EDITS) & (F.bit_count(x.parity.bitwiseXOR(y.parity)) <= 2 * MAX_EDITS)
    edits = F.floor(F.least(x.words, y.words) / WORDS_AN_EDIT)
    words = (F.abs(x.words - y.words) <= edits) & (F.bit_count(x.word_parity.bitwiseXOR(y.word_parity)) <= 2 * edits)
    return characters | ((F.least(x.n, y.n) >= LONG_CHARS) & (edits > 0) & words)


def _worth_reading(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """The pairs that the finer parities allow as well, for which the texts must be read."""
    described = lines.select("line", F.struct("n", "parity", "words", *_FINE).alias("of"))
    both = pairs.join(described.toDF("a", "x"), "a").join(described.toDF("b", "y"), "b")
    x, y = F.col("x"), F.col("y")
    characters = (F.abs(x.n - y.n) <= MAX_EDITS) & (F.bit_count(x.parity.bitwiseXOR(y.parity)) <= 2 * MAX_EDITS)
    differing = reduce(Column.__add__, (F.bit_count(x[f].bitwiseXOR(y[f])) for f in _FINE))
    words = differing <= 2 * F.floor(F.least(x.words, y.words) / WORDS_AN_EDIT)
    return both.where(characters | words).select("a", "b")


def compare_lines(pairs: DataFrame, docs: DataFrame, lines: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` of lines that are within the edits, read from where each first stands."""
    pairs = stored(_worth_reading(pairs, lines), "line_pairs")
    named = pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct()
    places = stored(lines.join(named, "line").select("line", "first.*"), "line_places")
    wanted = places.groupBy("doc_id").agg(F.collect_list(F.struct("line", "number")).alias("wanted"))
    found = docs.join(wanted, "doc_id").select(F.split("text", "\n").alias("parts"), F.explode("wanted").alias("w"))
    texts = stored(found.select("w.line", F.get("parts", F.col("w.number").cast("int")).alias("text")), "line_texts")
    once = texts.dropDuplicates(["line"])
    both = pairs.join(once.toDF("a", "x"), "a").join(once.toDF("b", "y"), "b")
    # Few bytes can be much work here, so the pairs are spread by number. A filter would be moved before that.
    both = both.repartition(math.ceil(pairs.count() / PAIRS_AT_ONCE) or 1, "a", "b").withColumn("close", F.levenshtein("x", "y", MAX_EDITS) >= 0)
    by_words = ~F.col("close") & (F.least(F.length("x"), F.length("y")) >= LONG_CHARS)
    both = both.select("a", "b", "close", *(F.when(by_words, F.col(c)).alias(c) for c in ("x", "y")))
    links = stored(both.mapInArrow(_close_pairs, "a bigint, b bigint"), "line_links")
    discard(pairs, places, texts)
    return links


def shared_lists(docs: DataFrame, lines: DataFrame, levels: np.ndarray) -> DataFrame:
    """The different lists that hold several distinct lines, with each line's number and measures."""
    size = lines.agg(F.sum(12 + F.col("words") * RUN / WORDS_AN_EDIT)).first()[0] or 0
    buckets = max(math.ceil(size / KEYS_AT_ONCE), shuffle_parts(docs))
    members = docs.select("text").mapInArrow(partial(_list_segments, buckets, levels), "bucket int, keys array<bigint>, members array<bigint>")
    listed = members.groupBy("bucket").applyInArrow(_shared, "key bigint, line bigint, own boolean")
    listed = stored(listed.distinct(), "line_segments")
    described = listed.withColumnRenamed("line", "hash").join(lines.select("hash", "line", *_MEASURES), "hash")
    described = stored(described.select("key", "own", F.struct("line", *_MEASURES).alias("of")), "line_segments")
    discard(listed)
    return described


def edited_copies(docs: DataFrame, lines: DataFrame, levels: np.ndarray) -> DataFrame:
    """Numbers ``line`` of the distinct lines that are close to an earlier original.

    An original is close to no earlier line. Lines are numbered by where they first stand.
    """
    lists = shared_lists(docs, lines, levels)

    # Every line first meets the earliest of each of its lists, which settles large groups of copies.
    heads = lists.where("own").groupBy("key").agg(F.min("of").alias("head"))
    pairs = lists.join(heads, "key").where((F.col("of.line") != F.col("head.line")) & _may_be_close("of", "head"))
    links = compare_lines(_ordered(pairs, "of", "head"), docs, lines)

    # A line that met nothing earlier is compared with all earlier ones of its lists. Lists of two are done.
    copies = links.select(F.col("b").alias("copy")).distinct()
    marked = lists.join(copies, F.col("of.line") == F.col("copy"), "left")
    open_lists = marked.groupBy("key").agg(F.count("*").alias("n"), F.max(F.when(F.col("copy").isNull(), F.col("of.line"))).alias("last"), F.min("of.line").alias("first"))
    open_lists = open_lists.where("n > 2 and last > first").select("key")
    marked = stored(marked.join(open_lists, "key").select("key", "own", "of", F.col("copy").isNull().alias("alone")), "open_lists")
    links = _with_links(links, marked.where("alone"), marked, docs, lines)
    discard(marked)

    # What is a copy of a copy may still be close to an original.
    copies = stored(links.select(F.col("b").alias("copy")).distinct(), "copied_lines")
    found = links.join(copies, F.col("a") == F.col("copy"), "left_anti").select("b").distinct()
    unsettled = copies.join(found, F.col("copy") == F.col("b"), "left_anti")
    later = stored(lists.join(unsettled, F.col("of.line") == F.col("copy"), "left_semi"), "unsettled_lists")
    originals = lists.join(later.select("key").distinct(), "key").join(copies, F.col("of.line") == F.col("copy"), "left_anti")
    links = _with_links(links, later, originals, docs, lines)
    discard(lists, later)
    return links.join(copies, F.col("a") == F.col("copy"), "left_anti").select(F.col("b").alias("line")).distinct()


def _ordered(pairs: DataFrame, x: str, y: str) -> DataFrame:
    """Each pair once, the earlier line as ``a``."""
    return pairs.select(F.least(f"{x}.line", f"{y}.line").alias("a"), F.greatest(f"{x}.line", f"{y}.line").alias("b")).distinct()


def _with_links(links: DataFrame, later: DataFrame, earlier: DataFrame, docs: DataFrame, lines: DataFrame) -> DataFrame:
    """``links`` and those between a line of ``later`` and one before it in a list of ``earlier``."""
    other = earlier.select("key", F.col("own").alias("other_own"), F.col("of").alias("other"))
    met = later.join(other, "key").where("other.line < of.line and (own or other_own)").where(_may_be_close("of", "other"))
    return links.union(compare_lines(_ordered(met, "of", "other"), docs, lines))


def _without(texts: pa.Array, numbers: pa.Array) -> pa.Array:
    out = []
    for text, dropped in zip(texts, numbers, strict=True):
        text, dropped = text.as_py(), dropped.as_py()
        if dropped:
            gone = set(dropped)
            text = "\n".join(line for k, line in enumerate(text.split("\n")) if k not in gone)
        out.append(text)
    return pa.array(out, pa.string())


def drop_repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every line that repeats an earlier one, and add ``n_repeated_lines``.

    Of equal lines the one in the document with the smallest id stays, there the first; this holds
    within a document as well. A line also goes if it is close to an earlier original: within
    ``MAX_EDITS`` edited characters, or from ``LONG_CHARS`` characters on one edited word in
    ``WORDS_AN_EDIT``. An original is a line that is close to no earlier one, so it always stays, and a
    line that only a chain of small changes joins to it stays too. Lines under ``MIN_CHARS``
    characters go only if they equal an earlier one, and stay if they have no letter or digit.
    All rows and other columns pass through; an input column ``n_repeated_lines`` is replaced.
    Null and empty texts stay as they are, and so do rows without an id, whose lines also count
    for nobody else. Rows that repeat an id are taken as the same document.
    """
    small_batches(docs.sparkSession)
    plain = docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null and text is not null")
    kind = f"doc_id {plain.schema['doc_id'].dataType.simpleString()}, number bigint, hash bigint, {', '.join(f'{m} bigint' for m in (*_MEASURES, *_FINE))}"
    listed = stored(plain.mapInArrow(_list_lines, kind), "line_list")
    placed, levels = listed.where("doc_id is not null"), _levels(listed.where("doc_id is null"))
    place = F.struct("doc_id", "number")
    distinct = stored(placed.groupBy("hash").agg(
        F.min(place).alias("first"), F.max(place).alias("last"), *(F.first(m).alias(m) for m in (*_MEASURES, *_FINE))
    ), "distinct_lines")
    lines = stored(distinct.orderBy("first").withColumn("line", F.monotonically_increasing_id()), "lines")
    discard(distinct)

    copies = edited_copies(plain, lines, levels).withColumn("copied", F.lit(True))
    repeated = lines.select("hash", "line", "first", "last").join(copies, "line", "left").where("copied or first <> last")
    repeated = stored(repeated.select("hash", "first", F.coalesce("copied", F.lit(False)).alias("copied")), "repeated_lines")
    gone = placed.select("doc_id", "number", "hash").join(repeated, "hash").where(F.col("copied") | (place != F.col("first")))
    gone = gone.groupBy("doc_id").agg(F.collect_set("number").alias("__gone"))
    joined = docs.drop("n_repeated_lines").join(gone.withColumnRenamed("doc_id", "__id"), F.col(id) == F.col("__id"), "left")
    return joined.withColumns({
        text: F.arrow_udf(_without, "string")(text, "__gone"),
        "n_repeated_lines": F.coalesce(F.size("__gone"), F.lit(0)),
    }).drop("__id", "__gone")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one already holds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs)
