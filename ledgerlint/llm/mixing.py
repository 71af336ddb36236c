"""Mixing: sample documents so that sources, languages and topics reach target shares of tokens.

Tokens are summed per combination of source, language and topic. Iterative proportional
fitting then scales these cells to the target shares of one column after the other until all
hold at once. A document's chance to stay is its cell's weight over the largest one, where cells
too small to matter for the targets don't count: they stay whole.
"""

from __future__ import annotations

from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlint.sources.intermediate import stored
from ledgerlint.sources.catalog import read_table

# Without given targets a share q becomes proportional to q ** TEMPER: small ones grow a little.
TEMPER = {"source": 0.9, "lang": 0.9, "topic": 1.0}
# Values with a smaller share grow no more than one with this share would.
RARE_SHARE = 0.01
# Cells of the largest weights that together hold at most this share of the wanted tokens stay whole.
SMALL_CELLS = 0.01
SWEEPS = 12
WORD = r"[^\x20\x09-\x0D]+"


def topic_of(text: Column) -> Column:
    """A coarse topic told from the text's form: legal notes, tables, contact data or prose."""
    return (
        F.when(text.rlike("(?i)licen[sc]ed? under|copyright|all rights reserved"), "legal")
        .when(text.contains(" | "), "table")
        .when(text.rlike(r"\w@\w"), "contact")
        .otherwise("prose")
    )


def _target_share(name: str, share: Column, targets: dict[str, dict[str, float]]) -> Column:
    """The share a value is to reach, up to a common factor."""
    if name not in targets:
        return share * F.pow(F.greatest(share, F.lit(RARE_SHARE)), F.lit(TEMPER.get(name, 1.0) - 1))
    given = F.create_map(*chain.from_iterable((F.lit(k), F.lit(float(v))) for k, v in targets[name].items()))
    return F.coalesce(F.get(F.array(given), F.lit(0))[F.col(name).cast("string")], F.lit(0.0))


def fit_weights(cells: DataFrame, columns: list[str], targets: dict[str, dict[str, float]]) -> DataFrame:
    """Add ``weight`` to ``cells (*columns, tokens)``: tokens times weight meet every target share.

    There are as many cells as combinations of values, however many documents there are, so
    they are fitted in one task without shuffles.
    """
    cells = cells.coalesce(1).withColumn("weight", F.lit(1.0))
    whole = Window.partitionBy(F.lit(1))
    for name in columns:
        own = F.sum("tokens").over(Window.partitionBy(name)) / F.sum("tokens").over(whole)
        cells = cells.withColumn(f"{name}_target", _target_share(name, own, targets))
    for _ in range(SWEEPS):
        for name in columns:
            now = F.sum(F.col("tokens") * F.col("weight")).over(Window.partitionBy(name))
            scaled = F.col("weight") * F.col(f"{name}_target") / F.nullif(now, F.lit(0.0))
            cells = cells.withColumn("weight", F.coalesce(scaled, F.lit(0.0)))
    return cells.select(*columns, "tokens", "weight")


def largest_weight(weights: DataFrame) -> DataFrame:
    """Add ``most``, the largest weight apart from those of cells too small to matter."""
    whole = Window.partitionBy(F.lit(1))
    wanted = F.col("tokens") * F.col("weight")
    reached = F.sum(wanted).over(whole.orderBy(F.desc("weight"))) > SMALL_CELLS * F.sum(wanted).over(whole)
    return weights.withColumn("reached", reached).withColumn("most", F.max(F.when(F.col("reached"), F.col("weight"))).over(whole)).drop("reached")


def mix_documents(
    docs: DataFrame,
    targets: dict[str, dict[str, float]] | None = None,
    columns: tuple[str, ...] = ("source", "lang", "topic"),
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add a struct ``mix (n_tokens, weight, probability, sampled)`` to every document.

    ``targets`` gives, for any of ``columns``, the share of tokens of each value; values left out
    get none. Columns without targets are levelled slightly (``TEMPER``). Shares may miss their
    targets by up to ``SMALL_CELLS``, so that a few rare documents don't thin out all others. Null values are a value
    of their own. Tokens are words. ``sampled`` follows from a hash of id and text, so equal
    rows share their fate and a rerun gives the same sample. A text without words has no tokens
    to weigh: it stays with its cell's probability, or goes if its cell has no token at all.
    An input column ``mix`` is replaced.
    """
    docs = docs.drop("mix").withColumn("__tokens", F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint"))
    cells = docs.groupBy(*columns).agg(F.sum("__tokens").alias("tokens"))
    weights = fit_weights(stored(cells, "mix_cells"), list(columns), targets or {})
    weights = largest_weight(weights).select(F.struct(*columns).alias("__cell"), F.col("weight").alias("__weight"), F.col("most").alias("__most"))
    weights = stored(weights, "mix_weights")

    same = reduce(lambda x, y: x & y, (F.col(c).eqNullSafe(F.col(f"__cell.{c}")) for c in columns))
    chance = F.coalesce(F.col("__weight") / F.nullif(F.col("__most"), F.lit(0.0)), F.lit(0.0))
    chance = F.least(chance, F.lit(1.0))
    draw = F.shiftrightunsigned(F.xxhash64(id, text), 11) / F.lit(float(1 << 53))
    mix = F.struct(F.col("__tokens").alias("n_tokens"), F.col("__weight").alias("weight"), chance.alias("probability"), (draw < chance).alias("sampled"))
    return docs.join(weights, same, "left").withColumn("mix", mix).drop("__tokens", "__cell", "__weight", "__most")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, probability and fate of every document."""
    docs = read_table(spark, data_dir, "documents").withColumn("topic", topic_of(F.col("text")))
    return mix_documents(docs).select("doc_id", "source", "lang", "topic", "mix.*")
