"""Turn raw documents into token ids for training, in five stages.

Every stage is a function (spark, docs, sf_dir) that works on all documents the
one before kept.  All but the last return the columns of ``documents``.  ``run``
writes each stage's result as Parquet under the cluster's shared folder and
reads it back for the next, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm import jaccard_join, quality_rules, sentencepiece_codec, source_mixing, substring_dedup
from cardwatch.llm.components import Scratch
from cardwatch.tables import read_table


# No column of documents is called this.
TIMES = "times taken by the source mix"


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the base rules or the likeness to trusted text reject."""
    ratios = quality_rules.log_ratios(*quality_rules.ngram_counts(docs, quality_rules.trusted_documents(spark, sf_dir)))
    return quality_rules.keep_good_documents(docs, ratios)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicate documents keep the one with the smallest id."""
    groups = jaccard_join.similar_documents(docs, Scratch(spark, "similar"))
    others = groups.where("component_id <> doc_id").select("doc_id")
    return docs.join(others.hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document already holds."""
    return substring_dedup.deduplicate_passages(docs, Scratch(spark, "passages"))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's share of the mix asks for."""
    taken = source_mixing.mix_sources(docs).where("passes > 0").select(
        "doc_id", F.array_repeat(F.lit(True), F.col("passes").cast("int")).alias(TIMES))
    return docs.join(taken.hint("shuffle_hash"), "doc_id").select(*docs.columns, F.explode(TIMES).alias(TIMES)).drop(TIMES)


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text as SentencePiece ids."""
    return sentencepiece_codec.encode_documents(docs, sentencepiece_codec.load_model())


STAGES = [("quality rules", keep_good_text),
          ("near duplicates", keep_one_of_similar),
          ("repeated passages", cut_repeated_passages),
          ("source mix", mix_by_source),
          ("token ids", encode_text)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    scratch = Scratch(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir))
    return docs
