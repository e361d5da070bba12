"""Standard runs of the corpus operators over a folder of tables, with production parameters.

Each function takes a session and the folder holding ``documents``, ``benchmark``, ``labels``,
``conversations`` and ``embeddings``, and returns one row per document, length or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from powercohort.llm import (
    bpe, chat_format, decontamination, language_id, lm_scoring, packing, quality, simhash, token_counts, toxicity, vector_dedup,
)
from powercohort.llm.tables import held_out

VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def vocabulary_file(name: str = VOCABULARY) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Documents per encoded length, with what a context limit of that length keeps and cuts."""
    docs = read(spark, folder, "documents")
    ids = bpe.encode(F.col("text"), bpe.tokenizer(docs, vocabulary_file()))
    return token_counts.length_histogram(docs.select((F.length(ids) / 4).cast("long").alias("n_tokens")))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = read(spark, folder, "documents")
    tokens = bpe.tokenizer(docs, vocabulary_file())
    made = docs.select("doc_id", bpe.round_trip(F.col("text"), tokens).alias("made")).select("doc_id", "made.*")
    return made.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in benchmark passages, and of which items."""
    found = decontamination.contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def domain_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's loss under a model of texts labelled good, less that under a model of the whole corpus."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return lm_scoring.score(docs, read(spark, folder, "labels").where("quality = 1 AND toxic = 0"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document; groups link fingerprints that differ in at most two bits."""
    found = simhash.near_duplicates(read(spark, folder, "documents"), shingle=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether it is high enough to keep."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    scored = quality.score(docs, quality.fit(docs, read(spark, folder, "labels")))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= quality.GOOD).cast("int").alias("predicted")
    )


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    found = language_id.predict(docs.select("doc_id", "text"), language_id.fit(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every vector at a cosine of 0.9 or more; one vector of each group is kept."""
    found = vector_dedup.near_duplicates(read(spark, folder, "embeddings"), min_cosine=0.9)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every training sequence that the documents are cut into: its place in its document, and a checksum of its token ids."""
    docs = read(spark, folder, "documents")
    tokens = packing.document_tokens(F.col("text"), packing.ByteTokenizer(docs, vocabulary_file(BYTE_VOCABULARY)))
    packed = packing.pack(docs.select("doc_id", tokens.alias("tokens")))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, and describe what the formatted text and its loss mask read back as."""
    made = chat_format.format_conversations(turns)
    read_back = made.select(
        "conv_id", "formatted", chat_format.parse(F.col("formatted")).alias("turns"),
        chat_format.masked_text(F.col("formatted"), F.col("loss_spans")).alias("learned"),
    )
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    digest = lambda x: F.sha2(x.cast("binary"), 256)
    return read_back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), digest(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), digest(F.col("learned")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def document_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of toxic language in every document, on the scale of the given labels."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    grades = read(spark, folder, "labels").select("doc_id", F.col("toxic").alias("severity"))
    return severity_report(docs, toxicity.fit(docs, grades))


def severity_report(docs: DataFrame, model: toxicity.SeverityModel) -> DataFrame:
    """Expected severity of every document; from half a grade on it counts as toxic."""
    return toxicity.score(docs.select("doc_id", "text"), model).select(
        "doc_id", "severity", "grade", (F.col("severity") >= toxicity.TOXIC).alias("toxic")
    )
