"""Finding people who hold several member accounts under slightly different names or phone numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlint.operators.components import components
from ledgerlint.sources.intermediate import stored

NAME_EDITS = 2
# Holders of one number are compared with each other up to so many distinct names; beyond, only where a third of the name agrees.
CROWD = 50

# Of two names at most NAME_EDITS apart, one third of the shorter stands unchanged in the longer, moved by no more
# edits than there are to its left or right: how much shorter the other name is, which third, and how far it moved.
_PLACES = [
    (shorter, third, moved)
    for shorter in range(NAME_EDITS + 1)
    for third in range(NAME_EDITS + 1)
    for moved in range(-third, third + 1)
    if abs(moved - shorter) <= NAME_EDITS - third
]


def phone_digits(phone: Column) -> Column:
    """The digits 0-9 of a phone number, less one leading 62 or else 0; null if none are left."""
    return F.nullif(F.regexp_replace(F.regexp_replace(phone, "[^0-9]", ""), "^(62|0)", ""), F.lit(""))


def _keys(shorter: int, third: int, moved: int) -> Column:
    """What a name looks like under one place, to meet a partner by."""
    size = F.length("name") - shorter
    start, stop = (F.floor(size * k / (NAME_EDITS + 1)).cast("int") for k in (third, third + 1))
    inside = (size >= 0) & (start + moved >= 0) & (stop + moved <= F.length("name"))
    part = F.substring("name", start + moved + 1, stop - start)
    return F.when(inside, F.struct(F.lit(third).alias("third"), size.alias("size"), part.alias("part"), F.lit(shorter == moved == 0).alias("own")))


def near_numbers(phones: DataFrame) -> DataFrame:
    """Pairs ``(phone, other)`` of the numbers in column ``phone`` that differ in exactly one digit, the lower one first.

    Numbers that agree in all digits but one meet under the rest. They are ten at most, and each is one bit there.
    """
    places = phones.select("phone", F.explode(F.sequence(F.lit(1), F.length("phone"))).alias("at"))
    rest = F.concat(F.substring("phone", F.lit(1), F.col("at") - 1), F.substring("phone", F.col("at") + 1, F.length("phone")))
    digit = F.expr("shiftleft(1, cast(substring(phone, at, 1) as int))")
    found = places.groupBy("at", rest.alias("rest")).agg(F.bit_or(digit).alias("digits")).where("bit_count(digits) > 1")
    found = found.withColumn("digits", F.expr("filter(sequence(0, 9), d -> getbit(digits, d) = 1)"))
    found = found.select("at", "rest", "digits", F.explode("digits").alias("low")).select("at", "rest", "low", F.explode("digits").alias("high")).where("low < high")
    left, right = F.substring("rest", F.lit(1), F.col("at") - 1), F.substring("rest", F.col("at"), F.length("rest"))
    return found.select(F.concat(left, "low", right).alias("phone"), F.concat(left, "high", right).alias("other"))


def _alike_in_crowds(holders: DataFrame, near: DataFrame) -> DataFrame:
    """Links ``(a, b)`` of alike holders where at least one of the two has a number with many holders."""
    crowded = holders.where("crowded").select("phone").distinct()
    beside = near.union(near.select("other", "phone")).join(crowded, "phone").union(crowded.select("phone", F.col("phone").alias("other")))
    beside = stored(beside.union(beside.select("other", "phone")).distinct(), "crowded_numbers")

    places = F.array_compact(F.array(*(_keys(*p) for p in _PLACES)))
    listed = holders.join(beside, "phone").select("who", "name", "other", F.inline(places))
    own = holders.join(beside.select("phone").distinct(), "phone").select("who", "name", "phone", F.inline(places)).where("own")
    own = own.select(F.col("phone").alias("other"), "third", "size", "part", F.col("who").alias("b"), F.col("name").alias("other_name"))
    met = listed.join(own, ["other", "third", "size", "part"]).where("who <> b")
    return met.where(F.levenshtein("name", "other_name", NAME_EDITS) >= 0).select(F.col("who").alias("a"), "b")


def same_people(accounts: DataFrame) -> DataFrame:
    """Accounts whose holder has at least two: ``user_id``, ``group_id`` (the lowest of them) and ``accounts``.

    ``accounts`` holds ``user_id``, ``name`` and ``phone_number``. Two accounts are alike if their phone numbers have equally many
    digits, at most one of them different, and their trimmed lower-case names are at most two edits apart; alike
    accounts belong together, also through others. Accounts without a digit or a name match nothing.

    Equal name and number are compared once, however many accounts share them. Others meet by their numbers, and the holders of a
    placeholder number only if a third of the name agrees too, so neither it nor a common name brings all its holders together.
    """
    known = accounts.select("user_id", F.lower(F.trim("name")).alias("name"), phone_digits(F.col("phone_number")).alias("phone"))
    known = stored(known.where("name is not null and phone is not null").withColumn("who", F.xxhash64("name", "phone")), "accounts")
    distinct = known.select("who", "name", "phone").distinct()
    numbers = stored(distinct.groupBy("phone").agg((F.count("*") > CROWD).alias("crowded")), "numbers")
    holders = stored(distinct.join(numbers, "phone"), "holders")
    near = stored(near_numbers(numbers), "near_numbers")

    few = holders.where("not crowded").select("who", "name", "phone")
    others = few.toDF("b", "other_name", "other")
    same = few.join(others, F.col("phone") == F.col("other")).where("who < b").select("who", "name", "b", "other_name")
    met = same.union(few.join(near, "phone").join(others, "other").select("who", "name", "b", "other_name"))
    links = met.where(F.levenshtein("name", "other_name", NAME_EDITS) >= 0).select(F.col("who").alias("a"), "b")
    links = links.union(_alike_in_crowds(holders, near))

    groups = components(links.distinct())
    grouped = known.join(groups, known.who == groups.node, "left").select("user_id", F.coalesce("component", "who").alias("person"))
    people = grouped.groupBy("person").agg(F.min("user_id").alias("group_id"), F.count("*").alias("accounts")).where("accounts > 1")
    return grouped.join(people, "person").select("user_id", "group_id", "accounts")
