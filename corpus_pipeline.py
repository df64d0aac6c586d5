"""From raw documents to training tokens.

Five stages, each over all that the one before kept: drop documents without any
letter and fill in missing languages, keep one of each group of near duplicates,
drop those that hold benchmark passages, sample to target weights, and encode the
rest as token ids. Each stage's result is written to the shared folder before the
next starts, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefeed.llm import decontamination, langid, mixing, simhash, token_store
from storefeed.llm.queries import END_ID, table, tokenizer_json
from storefeed.llm.shared import shared_folder, written


def _those(documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Documents whose id is (``left_semi``) or isn't (``left_anti``) among ``ids``; null matches null."""
    same = F.col("those.doc_id").eqNullSafe(F.col("docs.doc_id"))
    return documents.alias("docs").join(ids.alias("those"), same, how)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter; fill in ``lang`` where it is missing and can be told.

    Where no document has a ``lang`` to learn from, it stays null.
    """
    labelled = docs.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("label"))
    found = langid.identify(docs.where(F.col("text").rlike(r"\p{L}")), langid.train(labelled))
    told = F.nullif("lang_pred", F.lit(langid.UNDETERMINED))
    return found.withColumn("lang", F.coalesce("lang", told)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group, once."""
    groups = simhash.near_duplicate_groups(docs, shingle=3, max_bits=3)
    kept = groups.select(F.col("component_id").alias("doc_id")).distinct()
    return _those(docs, kept, "left_semi").dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return _those(docs, decontamination.contaminated(docs, table(spark, sf_dir, "benchmark")), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics have their target weights."""
    return _those(docs, mixing.mixed(docs).where("sampled"), "left_semi")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token store; return each document's place and checksum in it."""
    path = shared_folder(spark, "tokens")
    token_store.write_token_store(docs, path, tokenizer_json(), end_id=END_ID)
    return token_store.token_digests(spark, path)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
