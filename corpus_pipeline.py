"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written and
read again as the next stage's documents. All but the last keep the columns of
``documents``: doc_id, text, lang, source, n_chars, and any further ones unchanged,
whatever their names. An empty table gives an empty table at every stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.columns import stored
from tradelake.llm.language import LETTER, UNKNOWN, identify_language, learn_languages
from tradelake.llm.mixing import mix_sources, mixed_texts
from tradelake.llm.packing import pack_documents
from tradelake.llm.personal_data import sanitise
from tradelake.llm.simhash import drop_near_duplicates


COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _further_columns_aside(docs: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``operator`` applied to ``docs`` with the further columns held in one, where their names can't clash with its own."""
    further = [c for c in docs.columns if c not in COLUMNS]
    if not further:
        return operator(docs).select(*docs.columns)
    done = operator(docs.select(*COLUMNS, F.struct(*further).alias("further_columns")))
    return done.select(*(c if c in COLUMNS else F.col("further_columns")[c].alias(c) for c in docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the labelled languages, or in any if none is labelled; those without text or letters go."""
    samples = learn_languages(docs)
    if not samples.names:
        return docs.where(F.col("text").rlike(LETTER))
    return _further_columns_aside(docs, lambda d: identify_language(d, samples).where(F.col("lang_pred") != UNKNOWN))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked by at most 4 differing bits, and all without id."""
    return drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def remove_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, personal data and the terms that disclose it replaced; null texts stay null."""
    return sanitise(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; those without words are never taken."""
    mixed = _further_columns_aside(docs, lambda d: mixed_texts(mix_sources(d)))
    return mixed.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document, or piece of one, in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("personal_data", remove_personal_data),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
