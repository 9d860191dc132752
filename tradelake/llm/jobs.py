"""The operators applied to whole tables of a data folder, with production settings.

Every function takes (spark, data_dir), reads ``<data_dir>/<table>.parquet`` and
returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.language import identify_language, learn_languages
from tradelake.llm.main_text import extract_main_text
from tradelake.llm.manifest import build_manifest, fold, record_digest
from tradelake.llm.mixing import mix_sources
from tradelake.llm.nearest import top_k
from tradelake.llm.neighbours import near_vectors
from tradelake.llm.packing import pack_documents
from tradelake.llm.personal_data import KINDS, find_personal_data, span_text
from tradelake.llm.phrases import mine_phrases
from tradelake.llm.quality import rate_quality
from tradelake.llm.simhash import near_duplicate_groups
from tradelake.llm.token_rows import token_rows


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them; ``held_out`` marks the rest, for measuring."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)
    samples = learn_languages(docs.where(~F.col("held_out")))
    return identify_language(docs.drop("lang"), samples, keep_text=False).select("doc_id", "held_out", "lang_pred", "score")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def find_personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the spans found by form, and all spans."""
    found = find_personal_data(_table(spark, data_dir, "documents"))

    def found_as(rank: int) -> Column:
        return F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("long")

    counts = [found_as(rank).alias(f"n_{kind}") for rank, kind in enumerate(KINDS)]
    spans = span_text(F.array_sort(F.concat("base", "terms")))
    return found.select("doc_id", *counts, F.sha2(span_text(F.col("base")), 256).alias("base_sha256"), spans.alias("spans"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources at weights 1, 2 and 3 takes."""
    return mix_sources(_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")


def pack_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all documents in training sequences of 512 to 4,096 words."""
    return pack_documents(_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best other rows for every hundredth embedding, by the inner product of components in 1/1024."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    # Components that are not finite stay as they are: the search leaves such vectors out.
    whole = F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * 1024).cast("double")).otherwise(x.cast("double")))
    vectors = vectors.select("vec_id", whole.alias("vector"))
    return top_k(vectors.where("vec_id % 100 = 0"), vectors, "vec_id", "vector", k=10).select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))


def rate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether quality rules keep it."""
    return rate_quality(_table(spark, data_dir, "documents"))


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents in rows of 2,048, with the byte-pair vocabulary in the folder TOKENIZER_DIR."""
    return token_rows(_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def verify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proof of every document against the manifest of all, for a copy in which half of them lost their line feeds."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", "lang", "n_chars", "text")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    leaf = record_digest(*fields, F.col("text"))
    found = F.when(changed, record_digest(*fields, F.replace("text", F.lit("\n"), F.lit("")))).otherwise(leaf)
    manifest = build_manifest(docs.select("doc_id", "source", leaf.alias("leaf"), found.alias("found")), "source", "doc_id", "leaf")
    proof = F.array_join(F.transform("path", lambda side: F.concat(side["left"], side["right"])), "")
    proofs = manifest.prove().select(
        "record.doc_id", F.col("digest").alias("leaf"), "subroot", F.lit(manifest.root).cast("string").alias("root"), F.sha2(proof, 256).alias("proof_sha256"), fold(F.col("record.found"), F.col("path")).alias("folded_root")
    )
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five rows found nearest to every fiftieth embedding, by cosine."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return near_vectors(vectors.where("vec_id % 50 = 0"), vectors, "vec_id", "embedding", k=5)


def best_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of two or three words in every language that hold together best."""
    return mine_phrases(_table(spark, data_dir, "documents").select("lang", "text"))
