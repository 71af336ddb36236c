"""Relations the exports do not declare: which columns refer to which, and who referred whom."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from ledgerlint.functions.timestamps import parse_instant
from ledgerlint.operators.skew import hot_split_join
from ledgerlint.plans import sqltext as sql
from ledgerlint.session import use_utc
from ledgerlint.sources.catalog import read_table, read_tables
from ledgerlint.sources.intermediate import stored

# Columns whose marks share one number.
MARKS = 63


def column_overlaps(tables: dict[str, DataFrame]) -> DataFrame:
    """For every ordered pair of columns of one type that share a value, how many values the second lacks.

    Every distinct value is marked with the columns that hold it, one bit each, in a single pass that
    combines marks before its shuffle. Values with the same marks are then counted together,
    which leaves a small table. Boolean columns and nulls are left out.
    """
    columns = [(t, f.name, f.dataType.simpleString()) for t, df in tables.items() for f in df.schema if f.dataType != BooleanType()]
    numbers = {(t, c): k for k, (t, c, _) in enumerate(columns)}
    marks = [f"m{k}" for k in range(-(-len(columns) // MARKS))]

    def marked(table: str, column: str, kind: str) -> F.Column:
        word, bit = divmod(numbers[table, column], MARKS)
        bits = [F.lit(1 << bit if k == word else 0).cast("bigint").alias(m) for k, m in enumerate(marks)]
        return F.struct(F.lit(kind).alias("kind"), F.col(column).cast("string").alias("value"), *bits)

    values = reduce(DataFrame.unionByName, (
        df.select(F.inline(F.array(*(marked(t, c, k) for u, c, k in columns if u == t)))) for t, df in tables.items()
        if any(u == t for u, _, _ in columns)
    )).where("value is not null")
    held = values.groupBy("kind", "value").agg(*(F.bit_or(m).alias(m) for m in marks))
    counts = held.groupBy(*marks).agg(F.count("*").alias("n"))

    everywhere = F.array(*(
        F.when(F.col(marks[k // MARKS]).bitwiseAND(F.lit(1 << k % MARKS).cast("bigint")) != 0, k) for k in range(len(columns))
    ))
    counts = counts.select("n", F.array_compact(everywhere).alias("holders"))
    pairs = counts.select("n", F.explode("holders").alias("a"), "holders").select("n", "a", F.explode("holders").alias("b"))
    pairs = pairs.groupBy("a", "b").agg(F.sum("n").alias("common"))
    names = F.array(*(F.struct(F.lit(t).alias("t"), F.lit(c).alias("c")) for t, c, _ in columns))
    sizes = pairs.where("a = b").select("a", F.col("common").alias("distinct_values"))
    return pairs.where("a <> b").join(sizes, "a").select(
        names[F.col("a")]["t"].alias("table_name"), names[F.col("a")]["c"].alias("column_name"),
        names[F.col("b")]["t"].alias("referenced_table"), names[F.col("b")]["c"].alias("referenced_column"),
        "distinct_values", (F.col("distinct_values") - F.col("common")).alias("missing_values"),
    )


def inclusion_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns of the seven tables may refer to which others, and how many values lack their counterpart."""
    return column_overlaps(read_tables(spark, data_dir))


def chains_to_roots(parents: DataFrame) -> DataFrame:
    """Follow ``parents (child, parent)`` upwards: ``node, root, depth, circular`` for every node.

    A child has one parent. Every round doubles the steps each node has taken, so a chain of a
    million people takes twenty rounds. Chains that end do so at every depth below their own; once a
    round completes none, the rest run in circles and get a null root and depth. Rounds are
    written to the shared folder. Nodes that many others point to are split over tasks.
    """
    known = parents.where("child is not null and parent is not null")
    nodes = known.select(F.explode(F.array("child", "parent")).alias("node")).distinct()
    start = stored(nodes.join(known, nodes.node == known.child, "left").select("node", "parent"), "chain_nodes")
    roots = start.where("parent is null").select("node", F.col("node").alias("at"), F.lit(0).cast("bigint").alias("steps"), F.lit(True).alias("ended"))
    rest = start.where("parent is not null").select("node", F.col("parent").alias("at"), F.lit(1).cast("bigint").alias("steps"), F.lit(False).alias("ended"))
    done, left = [roots], rest.count()
    while left:
        targets = reduce(DataFrame.union, [*done, rest]).toDF("__target", "next", "more", "ends")
        moved = stored(hot_split_join(rest, targets, "at", "__target", "inner").select(
            "node", F.col("next").alias("at"), (F.col("steps") + F.col("more")).alias("steps"), F.col("ends").alias("ended")
        ), "chain_steps")
        done.append(moved.where("ended"))
        rest, before = moved.where("not ended"), left
        left = rest.count()
        if left == before:
            break
    ended = reduce(DataFrame.union, done).select("node", F.col("at").alias("root"), F.col("steps").alias("depth"), F.lit(False).alias("circular"))
    return ended.union(rest.select("node", F.lit(None), F.lit(None), F.lit(True)))


def referral_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every person, who started their chain of referrals and how many steps away; circles are marked.

    A person's referrer is that of their earliest referral with one; an unreadable time counts as later than any.
    """
    use_utc(spark)
    referrals = read_table(spark, data_dir, "user_referrals").select(
        "referral_id", "referrer_id", "referee_id", parse_instant("referral_at").alias("at")
    )
    first = F.min_by("referrer_id", F.struct(F.col("at").isNull(), "at", "referral_id"))
    referrers = referrals.where("referrer_id is not null and referee_id is not null").groupBy("referee_id").agg(first.alias("parent"))
    chains = chains_to_roots(referrers.withColumnRenamed("referee_id", "child"))
    people = referrals.select(F.explode(F.array("referrer_id", "referee_id")).alias("person")).where("person is not null").distinct()
    return people.join(chains, people.person == chains.node, "left").select(
        F.col("person").alias("person_id"),
        F.when(~F.coalesce("circular", F.lit(False)), F.coalesce("root", "person")).alias("root_id"),
        F.when(~F.coalesce("circular", F.lit(False)), F.coalesce("depth", F.lit(0))).cast("bigint").alias("depth"),
        F.coalesce("circular", F.lit(False)).alias("circular"),
    )


# --- Reference SQL (DuckDB, over views named after the tables) stating each job's result.

REFERRAL_CHAINS_SQL = f"""
WITH RECURSIVE r AS (SELECT DISTINCT referral_id, referrer_id, referee_id, {sql.instant('referral_at')} AS at_time FROM user_referrals),
parent AS (SELECT referee_id AS child, referrer_id AS parent FROM r WHERE referrer_id IS NOT NULL AND referee_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY referee_id ORDER BY at_time NULLS LAST, referral_id) = 1),
people AS (SELECT referrer_id AS person_id FROM r WHERE referrer_id IS NOT NULL UNION SELECT referee_id FROM r WHERE referee_id IS NOT NULL),
down AS (SELECT person_id, person_id AS root_id, CAST(0 AS BIGINT) AS depth FROM people WHERE person_id NOT IN (SELECT child FROM parent)
         UNION ALL SELECT p.child, d.root_id, d.depth + 1 FROM down d JOIN parent p ON p.parent = d.person_id)
SELECT p.person_id, d.root_id, d.depth, d.root_id IS NULL AS circular FROM people p LEFT JOIN down d USING (person_id)"""
