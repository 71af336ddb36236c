"""Near-copy groups, line dedup and embedding groups against comparing every pair."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from ledgerlint.operators.components import components
from ledgerlint.llm.lines import SLOTS, _list_lines, _list_segments, _shared, drop_repeated_lines, within_edits, within_wide_band
from ledgerlint.llm.near_copies import near_copy_groups, small_sizes
from ledgerlint.llm.similar_vectors import similar_vector_groups


def smallest_reachable(ids, links):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(label[a], label[b])
            changed |= label[a] != least or label[b] != least
            label[a] = label[b] = least
    return label


def shingles(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def changed(words, rng, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


def made_up_texts():
    """Invented texts: copies with changed words, a passage shared by many, tiny and empty texts."""
    rng = random.Random(7)
    passage = [f"shared{k}" for k in range(40)]
    texts = [None, "", " \t\n", "One two", "one TWO", "one two three", "É à é", "é à É"]
    for size in (6, 9, 13, 40, 150):
        base = [f"w{rng.randrange(1000)}" for _ in range(size)]
        texts += [" ".join(changed(base, rng, rng.choice((0, 1, 1, 2, 5)))) for _ in range(12)]
        texts += [" ".join(base[k:] + base[:k]) for k in (1, 2)] + [" ".join(base + ["end"])]
    texts += [" ".join(passage + [f"own{k}_{j}" for j in range(k)]) for k in range(0, 60, 3)]
    texts.append(" ".join(f"long{k}" for k in range(30_000)))
    return texts


def test_near_copy_groups_equal_all_pairs(spark):
    rows = [(k * 3, t, "x") for k, t in enumerate(made_up_texts())]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, component_id string")
    sets = {i: shingles(t) for i, t, _ in rows}
    links = [
        (i, j) for i in sets for j in sets
        if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])
    ]
    label = smallest_reachable(sets, links)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copy_groups(df).collect()}
    assert found == {i: (len(s), label[i]) for i, s in sets.items()}


def test_empty_tables_and_repeated_or_missing_ids(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert near_copy_groups(empty).count() == 0
    assert drop_repeated_lines(empty).count() == 0
    rows = [(1, "a b"), (1, "a b"), (None, "a b"), (None, "c d")]
    found = near_copy_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r[0] or 0, r[2] or 0) for r in found) == [(0, 0), (0, 1), (1, 1), (1, 1)]


def test_small_sizes_follow_the_sets_at_hand():
    assert small_sizes({5: 1000}) >= 5
    assert small_sizes({14: 1000}) < 14


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (7, 7), (None, 3)], "a bigint, b bigint")
    found = dict(map(tuple, components(links).collect()))
    assert found == {k: 0 for k in range(41)} | {100: 100, 101: 100}


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_edit_distance(most):
    rng = random.Random(most)
    pairs = [["".join(rng.choices("ab", k=rng.randrange(9))) for _ in "xy"] for _ in range(500)]
    first, second = ([np.array([ord(c) for c in p[k]], np.uint32) for p in pairs] for k in (0, 1))
    assert within_edits(first, second, most).tolist() == [edits(a, b) <= most for a, b in pairs]


def test_repeated_lines_go_short_ones_only_if_equal(spark):
    line = "The committee meets on the first Monday of every month."
    rows = [
        (5, f"{line}\nyes\nyes\nyet\n\n}}\n\n}}", "a"),
        (2, f"Intro of the second document.\n{line.replace('first', 'fiirst')}", "b"),
        (9, line.replace("Monday", "Tuesday"), "c"),
        (7, line + "!", "d"),
        (8, None, "e"),
        (None, line, "f"),
    ]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, line string")
    found = {r["line"]: (r["text"], r["n_repeated_lines"]) for r in drop_repeated_lines(df).collect()}
    assert found == {
        "a": ("yes\nyet\n\n}\n\n}", 2), "b": (rows[1][1], 0), "c": (rows[2][1], 0), "d": ("", 1), "e": (None, 0), "f": (line, 0)
    }


def test_long_lines_may_differ_in_a_tenth_of_their_words(spark):
    rng = random.Random(4)
    rows = []
    for n in (10, 14, 25, 60, 330):
        for _ in range(3):
            base = [rng.choice(("common", f"word{rng.randrange(500)}", "東")) for _ in range(n)] + ["closing-remark-of-the-made-up-line"]
            rows.append(base)
            for changes in (1, n // 10, n // 10 + 2):
                line = list(base)
                for at in rng.sample(range(n), changes):
                    line[at : at + 1] = rng.choice(([], ["replaced"], ["two", "words"]))
                rows.append(line)
    texts = [" ".join(r) for r in rows]

    def close(i, j):
        if edits(texts[i][:700], texts[j][:700]) <= 2 and len(texts[i]) < 700:
            return True
        least = min(len(rows[i]), len(rows[j]))
        return min(len(texts[i]), len(texts[j])) >= 60 and edits(rows[i], rows[j]) <= least // 10

    near = {i: [j for j in range(i) if i // 4 == j // 4 and close(i, j)] for i in range(len(rows))}
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: r["n_repeated_lines"] for r in drop_repeated_lines(df).collect()}
    assert found == {i: int(any(not near[j] for j in near[i])) for i in found}
    assert 15 < sum(found.values()) < 45


def test_chains_of_small_changes_keep_their_distant_lines(spark):
    # Made-up lines: one more word changes in each, and invoices that differ in numbers and dates.
    words = [f"word{k}" for k in range(20)]
    chain = [" ".join([f"other{j}" for j in range(k)] + words[k:]) for k in range(12)]
    bills = [f"Invoice number {n} was paid on {day} May" for n, day in ((4711, 12), (4712, 12), (4832, 12), (4834, 17), (9999, 30), (9998, 30))]
    rng = random.Random(6)
    digits = [f"Order {rng.randrange(10**4):04} has been shipped" for _ in range(400)]
    texts = chain + bills + digits

    def close(a, b):
        x, y = a.split(), b.split()
        return edits(a, b) <= 2 or (min(len(a), len(b)) >= 60 and edits(x, y) <= min(len(x), len(y)) // 10)

    near = {}
    for start, stop in ((0, 12), (12, 18), (18, len(texts))):
        near |= {i: [j for j in range(start, i) if close(texts[i], texts[j])] for i in range(start, stop)}
    expected = {i: int(any(texts[i] == texts[j] or not near[j] for j in near[i])) for i in near}
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: r["n_repeated_lines"] for r in drop_repeated_lines(df).collect()}
    assert found == expected
    assert [found[i] for i in range(12)] == [0, 1, 1] + [0] * 9
    assert [found[i] for i in range(12, 18)] == [0, 1, 0, 0, 0, 1]


def test_a_passage_in_many_different_lines_does_not_bring_them_together():
    # Made-up lines: each has the same twelve words within thirty of its own.
    rng = random.Random(8)
    passage = " ".join(f"shared{k}" for k in range(12))
    own = [[f"w{rng.randrange(10**9)}" for _ in range(30)] for _ in range(300)]
    texts = pa.array([" ".join([*o[:15], passage, *o[15:]]) for o in own])
    batch = pa.record_batch([pa.array(range(300)), texts], ["doc_id", "text"])
    counted = pa.Table.from_batches(_list_lines(iter([batch]))).filter(pc.field("doc_id").is_null())
    levels = np.zeros(SLOTS, np.uint8)
    levels[counted["number"].to_numpy()] = np.log2(counted["hash"].to_numpy())
    keys = [k for b in _list_segments(1, levels, iter([batch.select(["text"])])) for row in b["keys"].to_pylist() for k in row]
    assert max(Counter(keys).values()) < 5


def test_common_words_do_not_bring_different_lines_together():
    rng = random.Random(8)
    texts = pa.array([" ".join(rng.choices([f"w{k}" for k in range(40)], k=60)) for _ in range(300)])
    lists = _list_segments(1, np.zeros(SLOTS, np.uint8), iter([pa.record_batch([texts], ["text"])]))
    keys = Counter(k for b in lists for row in b["keys"].to_pylist() for k in row)
    assert len(keys) > 3000 and sum(n > 1 for n in keys.values()) < 10


def test_lines_that_share_many_keys_are_listed_together_once():
    # Lines 5 and 9 share three keys, line 7 joins them under a fourth, where 9 is listed under a segment not its own.
    keys = [[1, 1, 2, 2, 3, 3], [4, 4, 4, 8]]
    members = [[11, 19, 19, 11, 11, 19], [11, 18, 15, 11]]
    found = _shared(pa.table({"keys": keys, "members": members})).to_pylist()
    lists = {}
    for r in found:
        lists.setdefault(r["key"], []).append((r["line"], r["own"]))
    assert sorted(map(sorted, lists.values())) == [[(5, True), (7, True), (9, False)], [(5, True), (9, True)]]


def test_distance_of_long_sequences():
    rng = random.Random(5)
    for _ in range(300):
        a, b = (np.array(rng.choices(range(3), k=rng.randrange(1, 12)), np.uint32) for _ in "xy")
        for most in range(8):
            assert within_wide_band(a, b, most) == (edits(a.tolist(), b.tolist()) <= most)


def test_embedding_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((30, 16))
    vectors = np.concatenate([base, base + 0.02 * rng.standard_normal(base.shape), 3 * base[:5], base[:5]])
    rows = [(k, v.tolist(), k % 2 if k < 60 else (k - 60) % 5 % 2) for k, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [1.0] * 8]
    rows += [(100 + k, v, 0) for k, v in enumerate(odd)] + [(200, vectors[0].tolist(), None)]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows[: len(vectors)]}
    label_of = {i: label for i, _, label in rows}
    links = [(i, j) for i in unit for j in unit if i < j and label_of[i] == label_of[j] and unit[i] @ unit[j] >= 0.98]
    label = smallest_reachable([r[0] for r in rows], links)
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    for r in similar_vector_groups(df).collect():
        n = sum(r["vec_id"] in link for link in links)
        assert (r["n_links"], r["component_id"], r["kept"]) == (n, label[r["vec_id"]], label[r["vec_id"]] == r["vec_id"])
