"""Byte-level BPE by guess and check.

Every word is first cut greedily into the longest vocabulary entries. That guess is
the BPE encoding exactly when every pair of neighbouring tokens is stable, meaning no
merge across their border would have come first; this is tested for all pairs at once.
Only the words that fail are merged step by step.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.llm.words import text_chunks
from ledgerlint.session import small_batches
from ledgerlint.sources.catalog import read_table

# How the byte-level tokenizer cuts text into words.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Blocks whose letters, numbers and spaces are the same in every recent Unicode version.
SETTLED_TEXT = regex.compile(r"[\x00-ԯḀ-⁯₠-₿℀-⅏]*")
# White space on both sides of a space, or before a space that ends the text.
UNEVEN_SPACE = re.compile(r" (?<=\s )(?:\s|$)")
# Pieces of text whose tokens each worker remembers, about 50 MB.
CACHE_PIECES = 250_000
NEVER = np.int64(1) << 40


def _byte_letters() -> dict[str, int]:
    """The printable stand-in of each byte in byte-level vocabularies, mapped back to the byte.

    Printable Latin-1 characters stand for themselves, all others for the code points from 256 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


class Vocabulary:
    """The merge and lookup tables of one byte-level BPE tokenizer file."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        letters = _byte_letters()
        vocab = {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.bytes = [b""] * size
        for token, i in vocab.items():
            self.bytes[i] = token
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        merges: list[tuple[int, int, int]] = []  # two tokens and what they make, by rank
        self.rank = np.full(size, -1, np.int64)
        self.left, self.right = np.arange(size), np.arange(size)
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            a, b = (bytes(letters[c] for c in x) for x in (a, b))
            x, y, z = vocab[a], vocab[b], vocab[a + b]
            merges.append((x, y, z))
            if self.rank[z] < 0:
                self.rank[z], self.left[z], self.right[z] = rank, x, y
        first, second, self.made_by = np.array(merges, np.int64).reshape(-1, 3).T
        order = np.argsort(first * size + second)
        self.pair_keys, self.pair_ranks, self.size = (first * size + second)[order], order, size
        self.of_byte = np.array([vocab[bytes([b])] for b in range(256)])
        self._build_trie(vocab)
        made = np.flatnonzero(self.rank >= 0)
        self.whole = np.ones(size, bool)
        self.whole[made] = self.stable(
            self.left[made], self.right[made], self.rank[made]
        )
        for token in made[np.argsort(self.rank[made])]:  # parts come before what they make
            self.whole[token] &= self.whole[self.left[token]] & self.whole[self.right[token]]

    def _build_trie(self, vocab: dict[bytes, int]) -> None:
        """The vocabulary's trie as sorted edges ``node * 256 + byte``; edge k leads to node k + 1."""
        nodes, edges, token = {b"": 0}, [], [-1]
        for word in sorted({w[:k] for w in vocab for k in range(1, len(w) + 1)}, key=lambda w: (len(w), w)):
            edges.append(nodes[word[:-1]] * 256 + word[-1])
            nodes[word] = len(nodes)
            token.append(vocab.get(word, -1))
        self.edges, self.node_token = np.array(edges, np.int32), np.array(token, np.int32)

    def _step(self, node: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """The node that each byte leads to, or -1."""
        edge = node * np.int32(256) + byte
        at = np.minimum(np.searchsorted(self.edges, edge), len(self.edges) - 1)
        return np.where(self.edges[at] == edge, at + 1, -1).astype(np.int32)

    def merge_rank(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        key = x * self.size + y
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], NEVER)

    def stable(self, x: np.ndarray, y: np.ndarray, until: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether BPE leaves the border between each two tokens alone (before merge ``until``).

        The merges beside the border are undone, newest first. At every moment the two
        pieces that meet there existed together until one was merged away from the border;
        a merge of the two with an earlier rank would have joined them. Equal ranks go from
        left to right.
        """
        x, y = x.astype(np.int64), y.astype(np.int64)
        ok = np.ones(len(x), bool)
        x_gone = np.broadcast_to(np.int64(until), x.shape).copy()
        y_gone = x_gone.copy()
        live = np.arange(len(x))
        while len(live):
            a, b = x[live], y[live]
            joined = self.merge_rank(a, b)
            bad = (joined < x_gone[live]) & (joined <= y_gone[live])
            ok[live[bad]] = False
            made_a, made_b = self.rank[a], self.rank[b]
            live_on = ~bad & (np.maximum(made_a, made_b) >= 0)
            undo_b = live_on & (made_b >= made_a)
            undo_a = live_on & ~undo_b
            i, j = live[undo_b], live[undo_a]
            y_gone[i], y[i] = made_b[undo_b], self.left[b[undo_b]]
            x_gone[j], x[j] = made_a[undo_a], self.right[a[undo_a]]
            live = live[live_on]
        return ok

    def longest_matches(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Greedy tokens of all words, and each word's number of tokens."""
        raw = np.frombuffer(b"".join(words) + b"\0", np.uint8)
        end = np.cumsum([len(w) for w in words])
        at = np.concatenate(([0], end[:-1]))
        live = np.flatnonzero(at < end)
        owners, found = [], []
        while len(live):
            start = at[live]
            node = np.zeros(len(live), np.int32)
            best = np.full(len(live), -1, np.int32)
            length = np.zeros(len(live), np.int64)
            walk, depth = np.arange(len(live)), 0
            while len(walk):
                node = self._step(node, raw[start[walk] + depth])
                alive = node >= 0
                walk, node, depth = walk[alive], node[alive], depth + 1
                token = self.node_token[node]
                hit = token >= 0
                best[walk[hit]], length[walk[hit]] = token[hit], depth
                inside = start[walk] + depth < end[live[walk]]
                walk, node = walk[inside], node[inside]
            owners.append(live)
            found.append(best)
            at[live] += length
            live = live[at[live] < end[live]]
        owner = np.concatenate(owners) if owners else np.zeros(0, np.int64)
        tokens = np.concatenate(found) if found else np.zeros(0, np.int32)
        return tokens[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))

    def merge_exactly(self, words: list[bytes]) -> dict[int, np.ndarray]:
        """Plain BPE, all words side by side: each round applies every word's earliest merge,
        leftmost first. Returns token ids by the word's place in the list."""
        tokens = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done: dict[int, np.ndarray] = {}

        def ranks(at: np.ndarray) -> np.ndarray:
            """The merge rank of the pairs that begin at these places."""
            last = at == len(tokens) - 1
            to = np.where(last, at, at + 1)
            apart = last | (owner[to] != owner[at])
            return np.where(apart, NEVER, self.merge_rank(tokens[at], tokens[to]))

        rank = ranks(np.arange(len(tokens)))
        while len(tokens):
            starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            sizes = np.diff(np.append(starts, len(tokens)))
            first = np.minimum.reduceat(rank, starts)
            for k in np.flatnonzero(first == NEVER):
                done[int(owner[starts[k]])] = tokens[starts[k] : starts[k] + sizes[k]]
            first = np.repeat(first, sizes)
            hits = np.flatnonzero((rank == first) & (first < NEVER))
            # Overlapping pairs (equal tokens in a row): every second one joins.
            new_run = np.concatenate(([True], hits[1:] != hits[:-1] + 1))[: len(hits)]
            place = np.arange(len(hits))
            hits = hits[(place - np.maximum.accumulate(np.where(new_run, place, 0))) % 2 == 0]
            tokens = tokens.copy()
            tokens[hits] = self.made_by[rank[hits]]
            keep = first < NEVER
            keep[hits + 1] = False
            moved = np.cumsum(keep) - 1
            tokens, owner, rank = tokens[keep], owner[keep], rank[keep]
            changed = moved[hits]
            changed = np.union1d(changed, changed[changed > 0] - 1)
            rank[changed] = ranks(changed)
        return done

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word, as little-endian 32-bit integers."""
        tokens, counts = self.longest_matches(words)
        ends = np.cumsum(counts)
        good = np.ones(len(words), bool)
        owner = np.repeat(np.arange(len(words)), counts)
        good[owner[~self.whole[tokens]]] = False
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pair, back = np.unique(
            tokens[inner].astype(np.int64) * self.size + tokens[inner + 1], return_inverse=True
        )
        stable = self.stable(pair // self.size, pair % self.size)
        good[owner[inner[~stable[back]]]] = False
        ids = tokens.astype("<u4").tobytes()
        out = [ids[4 * (e - c) : 4 * e] for e, c in zip(ends.tolist(), counts.tolist(), strict=True)]
        failed = np.flatnonzero(~good).tolist()
        for k, exact in self.merge_exactly([words[i] for i in failed]).items():
            out[failed[k]] = exact.astype("<u4").tobytes()
        return out


class Encoder:
    """Encodes and decodes texts; pieces seen before are looked up."""

    def __init__(self, definition: str) -> None:
        from tokenizers.pre_tokenizers import ByteLevel

        self.vocabulary = Vocabulary(definition)
        self.words = regex.compile(WORD_PATTERN)
        self.newer = ByteLevel(add_prefix_space=False)
        names = sorted(map(regex.escape, self.vocabulary.special), key=len, reverse=True)
        self.special = regex.compile(f"({'|'.join(names)})") if names else None
        self.known: dict[str, bytes] = {}

    def split(self, text: str) -> list[str]:
        """Cut a text into words, special tokens standing alone."""
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            return [w for k, p in enumerate(parts) for w in ([p] if k % 2 else self.split(p))]
        if SETTLED_TEXT.fullmatch(text):
            return self.words.findall(text)
        # Newer letters: the tokenizers library's own Unicode tables decide.
        return [text[a:b] for _, (a, b) in self.newer.pre_tokenize_str(text)]

    def encode_words(self, texts: Iterable[str]) -> dict[str, bytes]:
        """The token ids of every distinct text, its words encoded together."""
        split = {t: self.split(t) for t in texts}
        words = list({w for found in split.values() for w in found})
        known = dict(zip(words, self.vocabulary.encode_words([w.encode() for w in words]), strict=True))
        known |= {t: np.array([i], "<u4").tobytes() for t, i in self.vocabulary.special.items()}
        return {t: b"".join(map(known.__getitem__, found)) for t, found in split.items()}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of every text.

        A word never reaches over a single space after other text, so plain texts are cut
        there and pieces seen before are looked up. Texts where white space surrounds a
        space, or that hold special tokens, are split as a whole.
        """
        plain = [
            not UNEVEN_SPACE.search(t) and not any(name in t for name in self.vocabulary.special)
            for t in texts
        ]
        pieces = [t.split(" ") if ok else [] for t, ok in zip(texts, plain, strict=True)]
        # Only a text's first piece has no space before it.
        whole = {t for t, ok in zip(texts, plain, strict=True) if not ok}
        whole = self.encode_words(whole.union(found.pop(0) for found in pieces if found))
        new = set().union(*pieces) - self.known.keys()
        if len(self.known) + len(new) > CACHE_PIECES:
            self.known, new = {}, set().union(*pieces)
        ids = self.encode_words(" " + p for p in new)
        self.known.update((p, ids[" " + p]) for p in new)
        del ids
        return [
            np.frombuffer(
                whole[t.split(" ", 1)[0]] + b"".join(map(self.known.__getitem__, found)) if ok else whole[t],
                "<u4",
            )
            for t, ok, found in zip(texts, plain, pieces, strict=True)
        ]

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are no valid text become replacement characters."""
        return b"".join(map(self.vocabulary.bytes.__getitem__, ids.tolist())).decode(errors="replace")


@lru_cache(maxsize=2)
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


def _runs(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in runs of a few megabytes, null as the empty text."""
    for first, end, _, _ in text_chunks(texts):
        yield [t or "" for t in texts[first:end].to_pylist()]


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's text, read once on the driver and sent along with the tasks.

    ``path`` defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        return file.read()


def encode_text(text: Column, tokenizer: str | None = None) -> Column:
    """Token ids of a text column as an array of integers; null counts as empty."""
    definition = read_tokenizer(tokenizer)

    def encode(texts: pa.Array) -> pa.Array:
        encoder = _encoder(definition)
        ids = [i.astype(np.int32) for part in _runs(texts) for i in encoder.encode(part)]
        return pa.array(ids, pa.list_(pa.int32()))

    return F.arrow_udf(encode, "array<int>")(text)


def decode_ids(ids: Column, tokenizer: str | None = None) -> Column:
    """The texts of arrays of token ids; null counts as empty."""
    definition = read_tokenizer(tokenizer)

    def decode(lists: pa.Array) -> pa.Array:
        encoder = _encoder(definition)
        return pa.array([encoder.decode(np.array(x or [], np.int64)) for x in lists.to_pylist()], pa.string())

    return F.arrow_udf(decode, "string")(ids)


def round_trip_digests(text: Column, tokenizer: str | None = None) -> Column:
    """Encode and decode each text; return the number of ids and digests of both results."""
    definition = read_tokenizer(tokenizer)

    def digest(texts: pa.Array) -> pa.Array:
        encoder = _encoder(definition)
        counts, ids_digests, text_digests = [], [], []
        for part in _runs(texts):
            for ids in encoder.encode(part):
                counts.append(len(ids))
                ids_digests.append(hashlib.sha256(ids.tobytes()).hexdigest())
                text_digests.append(hashlib.sha256(encoder.decode(ids).encode()).hexdigest())
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())],
            names=["n_tokens", "ids_sha256", "decoded_sha256"],
        )

    kind = "struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>"
    return F.arrow_udf(digest, kind)(text)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text of every document."""
    small_batches(spark)
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", round_trip_digests(F.col("text")).alias("t")).select("doc_id", "t.*")
