"""Accounts of one person by comparing all pairs of made-up accounts."""

from __future__ import annotations

import random
import re

from ledgerlint.plans import identity
from ledgerlint.plans.identity import near_numbers, same_people


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        new = [i + 1]
        for j, y in enumerate(b):
            new.append(min(new[-1] + 1, row[j + 1] + 1, row[j] + (x != y)))
        row = new
    return row[-1]


def _groups(accounts):
    known = [(u, n.strip(" ").lower(), re.sub("^(62|0)", "", re.sub("[^0-9]", "", p))) for u, n, p in accounts if n is not None and p]
    head = {u: u for u, _, _ in known}

    def find(u):
        while head[u] != u:
            u = head[u]
        return u

    for k, (u, n, p) in enumerate(known):
        for v, m, q in known[:k]:
            if p and len(p) == len(q) and sum(a != b for a, b in zip(p, q)) <= 1 and _distance(n, m) <= 2:
                low, high = sorted((find(u), find(v)))
                head[high] = low
    people = {}
    for u in head:
        people.setdefault(find(u), []).append(u)
    return {(u, low, len(held)) for low, held in people.items() if len(held) > 1 for u in held}


def test_groups_equal_comparing_all_pairs(spark):
    rng = random.Random(21)
    names, accounts = ["budi santoso", "siti aminah", "Al", "x", "dewi lestari putri"], []
    for k in range(250):
        name, phone = list(rng.choice(names)), list(rng.choice(["081234567890", "+62 812 3456 7890", "0811111111", "5", "0000000000"]))
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(name) + 1)
            name[at : at + rng.randrange(2)] = rng.choice(["", "a", "Z", "é"])
        for _ in range(rng.randrange(3)):
            phone[rng.randrange(len(phone))] = rng.choice("0123456789")
        accounts.append((f"u{k:03}", "".join(name), "".join(phone)))
    accounts += [("n1", None, "0811111111"), ("n2", "al", None), ("n3", "al", "-"), ("n4", "al", "62"), ("n5", " AL ", "811111111")]
    got = {tuple(r) for r in same_people(spark.createDataFrame(accounts, "user_id string, name string, phone_number string")).collect()}
    assert got == _groups(accounts) and len(got) > 50


def test_no_accounts(spark):
    assert same_people(spark.createDataFrame([], "user_id string, name string, phone_number string")).count() == 0


def test_only_numbers_that_differ_in_one_digit_meet(spark):
    phones = [f"81234{k:05}" for k in range(0, 100_000, 37)] + ["8123400001", "5", "7", "81234"]
    got = [tuple(r) for r in near_numbers(spark.createDataFrame([(p,) for p in phones], "phone string")).collect()]
    known = set(phones)
    near = {(p, q) for p in known for k in range(len(p)) for d in "0123456789" if (q := p[:k] + d + p[k + 1 :]) in known and p < q}
    assert len(got) == len(set(got)) and set(got) == near and ("5", "7") in near


def test_holders_of_a_crowded_number(spark, monkeypatch):
    monkeypatch.setattr(identity, "CROWD", 3)
    rng = random.Random(4)
    names = ["budi santoso", "siti aminah", "al", "dewi lestari putri"]
    accounts = []
    for k in range(120):
        name = list(rng.choice(names))
        for _ in range(rng.randrange(4)):
            name[rng.randrange(len(name))] = rng.choice(["", "a", "z"])
        accounts.append((f"u{k:03}", "".join(name), rng.choice(["0811111111"] * 6 + ["0811111112", "0811111122", "0899", "0898"])))
    got = {tuple(r) for r in same_people(spark.createDataFrame(accounts, "user_id string, name string, phone_number string")).collect()}
    assert got == _groups(accounts)
