"""From raw documents to training tokens: five stages, each over all that the one before kept.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is written as
Parquet and read again as the next one's input. All but the last return the columns of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.llm.bpe import encode_text
from ledgerlint.llm.lines import drop_repeated_lines
from ledgerlint.llm.mixing import mix_documents, topic_of
from ledgerlint.llm.near_copies import near_copy_groups
from ledgerlint.llm.repetition import judge_repetition
from ledgerlint.session import small_batches
from ledgerlint.sources.intermediate import stored
from ledgerlint.sources.catalog import read_table


def keep_well_formed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short or mostly repeat themselves."""
    return judge_repetition(docs).where("quality.kept").select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that an earlier document holds, and documents of which nothing is left."""
    left = drop_repeated_lines(docs).where("n_repeated_lines = 0 or trim(text) <> ''")
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return left.withColumn("n_chars", F.when(F.col("n_repeated_lines") > 0, n_chars).otherwise(F.col("n_chars"))).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near copies keep the document with the smallest id."""
    copies = near_copy_groups(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def sample_to_target_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Level the shares of sources and languages a little."""
    mixed = mix_documents(docs.withColumn("topic", topic_of(F.col("text"))))
    return mixed.where("mix.sampled").select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every remaining document, ready to train on, and their number."""
    small_batches(spark)
    encoded = docs.select("doc_id", "source", "lang", encode_text(F.col("text")).alias("ids"))
    return encoded.withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("quality rules", keep_well_formed),
    ("line dedup", remove_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("source mix", sample_to_target_mix),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
