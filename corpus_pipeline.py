"""From raw documents to token ids: filter, de-duplicate, decontaminate, encode.

Each stage takes (spark, docs, folder) and returns what it keeps; all but the last return the columns of
``documents``.  ``run`` writes each stage's result as Parquet under the shared checkpoint folder, so the next one, and a
task that is run again, reads stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from powercohort.llm import bpe, decontamination, jobs, language_id, quality, simhash
from powercohort.llm.tables import stored

#: A text whose likeliest language is less likely than this is no text in one of the languages.
MIN_LANGUAGE_SCORE = 0.5


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the quality model scores high enough."""
    model = quality.fit(docs, jobs.read(spark, folder, "labels"))
    return quality.score(docs, model).where(F.col("score") >= quality.GOOD).select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose language is recognised."""
    found = language_id.predict(docs, language_id.fit(docs))
    kept = found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE))
    return kept.select(*docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose fingerprints are linked."""
    return simhash.without_near_duplicates(docs, shingle=3, max_bits=2)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that share no passage with a benchmark item."""
    return decontamination.decontaminated(docs, jobs.read(spark, folder, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every document: its id, language and source, token count, and packed 32-bit token ids."""
    ids = bpe.encode(F.col("text"), bpe.tokenizer(docs, jobs.vocabulary_file()))
    encoded = docs.select("doc_id", "lang", "source", ids.alias("token_ids"))
    return encoded.withColumn("n_tokens", (F.length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality", good_quality),
    ("language", known_language),
    ("near_duplicates", one_of_near_duplicates),
    ("benchmark_passages", without_benchmark_passages),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, each on what the one before has kept."""
    docs = jobs.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
