"""Named accept and reject rules, one flag column each, and a verdict.

A row is valid when at least one accept rule holds and no reject rule does; a
row that fires no rule at all is invalid. Rules use two-valued logic: every
condition is a boolean that is never null, so each leaf predicate is made
non-null (``holds``) before it is negated or combined.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def holds(condition: Column) -> Column:
    """The condition as a never-null boolean; unknown counts as false."""
    return F.coalesce(condition, F.lit(False))


@dataclass(frozen=True)
class Rule:
    name: str
    condition: Column
    description: str


@dataclass(frozen=True)
class RuleSet:
    accept: tuple[Rule, ...]
    reject: tuple[Rule, ...]

    @property
    def rules(self) -> tuple[Rule, ...]:
        return self.accept + self.reject

    def flag_columns(self) -> list[Column]:
        return [holds(r.condition).alias(r.name) for r in self.rules]

    def verdict(self) -> Column:
        """Some accept flag and no reject flag; reads the flag columns by name."""
        accepted = reduce(or_, [F.col(r.name) for r in self.accept])
        rejected = reduce(or_, [F.col(r.name) for r in self.reject])
        return accepted & ~rejected


def apply_rules(df: DataFrame, rules: RuleSet, verdict_col: str) -> DataFrame:
    """Add one flag column per rule and the verdict column."""
    flagged = df.select("*", *rules.flag_columns())
    return flagged.withColumn(verdict_col, rules.verdict())
