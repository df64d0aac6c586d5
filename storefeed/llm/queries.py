"""The operators applied to the shared tables.

Each function takes the session and the folder that holds the tables as
``<name>.parquet``, and returns one row per document, page or query.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storefeed.llm import (decontamination, html_content, langid, license_notices, mixing, simhash, substrings,
                           token_store, toxicity, url_rules, vector_search)
from storefeed.llm.shared import shared_folder

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/")]
LICENSE_PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}

# What ``vector_top_k`` returns, as DuckDB SQL.
VECTOR_TOP_K_SQL = """
WITH vectors AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v
  FROM embeddings
  WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
  SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
  FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id, (row_number() OVER best)::INTEGER AS rank, vec_id, score FROM scored
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id) QUALIFY rank <= 5
"""


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_json(folder: str | None = None) -> str:
    """The tokenizer's JSON, from ``folder`` or the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as handle:
        return handle.read()


def fold(id_col: str, folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(0))


def language_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of them is held out of the training."""
    documents = table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    labelled = documents.where(~held_out).select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("label"))
    found = langid.identify(documents.select("doc_id", "text"), langid.train(labelled))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def token_digests_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents into a token store and check-sum what is read back."""
    path = shared_folder(spark, "tokens")
    token_store.write_token_store(table(spark, tables_dir, "documents"), path, tokenizer_json(), end_id=END_ID)
    return token_store.token_digests(spark, path)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, with its place and edits."""
    return decontamination.contaminated(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def vector_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 best other vectors of every fiftieth one, by integer inner product."""
    vectors = vector_search.quantised(table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    best = vector_search.top_k(vectors.where("id % 50 = 0"), vectors, 5)
    return best.select("query_id", "rank", "vec_id", "score")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's calibrated probability in the mixture, and whether it is drawn."""
    return mixing.mixed(table(spark, tables_dir, "documents"))


def toxicity_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; the labels of a fifth are held out of the training."""
    documents, held_out = table(spark, tables_dir, "documents"), fold("doc_id", 5) == 0
    labels = table(spark, tables_dir, "labels").where(~held_out)
    model = toxicity.train(labels.select(F.col("doc_id").alias("id"), F.col("toxic").alias("label")), documents)
    return toxicity.toxicity(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def simhash_groups_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(table(spark, tables_dir, "documents"), shingle=3, max_bits=3)


def main_text_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article text of every page."""
    return html_content.extract(table(spark, tables_dir, "pages"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing strings of 100 bytes that occur earlier leaves of every document."""
    cut = substrings.without_repeats(table(spark, tables_dir, "documents"), length=100)
    gone = F.aggregate("runs", F.lit(0).cast("long"), lambda total, run: total + run[1] - run[0])
    return cut.select("doc_id", "n_bytes", gone.alias("n_removed"), F.size("runs").cast("long").alias("n_spans"),
                      "kept_sha256")


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_rules.judge_urls(table(spark, tables_dir, "pages"), URL_RULES)


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names, by set phrases and by licence templates."""
    phrases = {f"{label}/phrase": phrase for label, phrase in LICENSE_PHRASES.items()}
    found = license_notices.find_licenses(table(spark, tables_dir, "documents").select("doc_id", "text"),
                                          license_notices.TEMPLATES | phrases)
    stated = F.filter("matches", lambda m: m["template"].endswith("/phrase"))
    starts = F.transform(stated, lambda m: m["first_word"])
    return found.select("doc_id", "n_words", F.size(stated).cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        _labels(stated).alias("base_labels"), _labels(F.col("matches")).alias("labels"),
                        F.col("license_share").alias("score"))


def _labels(matches: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(
        F.transform(matches, lambda m: F.split_part(m["template"], F.lit("/"), F.lit(1))))), ",")


def run_digests(found: DataFrame) -> DataFrame:
    """What ``periodic_runs.find_runs`` found in every document: its most repetitive run, and digests."""
    # Ratios of lengths below 2**26 differ as doubles whenever they differ.
    order = F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("less"), r["start"].alias("start"),
                                                   r["period"].alias("period"), r["length"].alias("length")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    best = F.array_min(order)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), *(best[c].alias(c) for c in ("start", "length", "period")),
        F.floor(best["length"] * 1000 / best["period"]).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
