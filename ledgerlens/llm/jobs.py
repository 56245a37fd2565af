"""Training-data jobs over whole tables: each takes a session and a folder of tables and returns its result.

The operators keep texts, spans and files; these jobs reduce them to one row for each
document, page or vector, with digests in place of long values.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    decontamination,
    language_model,
    line_dedup,
    packing,
    perspectives,
    phrases,
    quality,
    simhash,
    token_counts,
    toxicity,
    vector_links,
    web_archive,
)
from ledgerlens.llm.text import fold, rated_texts
from ledgerlens.operators.joins import hot_keys_by_count, salted_join
from ledgerlens.session import job_dir, run_id
from ledgerlens.sources.tables import read_table

TOXIC_FROM = 0.3


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer, the byte-level one by default, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's number of near copies (cosine 0.93 or more, same label) and the group it belongs to."""
    links = vector_links.near_vectors(read_table(spark, tables_dir, "embeddings"), least=0.93)
    return links.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def simhash_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash in hexadecimal and the group of documents within two bits of one another."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, radius=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def web_archive_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC records in the session's shared folder, then read back what was stored of each."""
    folder = job_dir(spark, "web-archive", run_id())
    return web_archive.catalog(web_archive.write_archive(read_table(spark, tables_dir, "pages"), folder))


def shared_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document has, how many of them ten or more documents share, and a digest of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    left = line_dedup.drop_shared_lines(docs, line_dedup.revise(None, docs, min_docs=10))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ratings outside the held-out fourth."""
    return read_table(spark, tables_dir, "labels").where(fold("doc_id", 4) != 2)


def quality_grades(spark: SparkSession, tables_dir: str, max_rated: int = 4_000) -> DataFrame:
    """Each document's expected grade, its chance of being readable at all, and whether to select it.

    Ratings have three grades: 0 for poor text, 1 for good text that is toxic, 2 for good text.
    The model learns from about ``max_rated`` of them at most.
    """
    grade = F.when(F.col("quality") == 0, 0).when((F.col("quality") == 1) & (F.col("toxic") == 1), 1).when(
        (F.col("quality") == 1) & (F.col("toxic") == 0), 2
    )
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    grades = _ratings(spark, tables_dir).select("doc_id", grade.alias("grade")).where("grade is not null")
    graded = quality.grade(docs, quality.fit(rated_texts(docs, grades, max_rated)))
    readable = F.coalesce(F.get("grade_tails", F.lit(0)), F.lit(1.0))
    return graded.select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "expected_grade", readable.alias("score"), (readable >= 0.5).alias("selected")
    )


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's log10 probability by byte contexts and by word counts, learned from six sevenths of the corpus."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = language_model.score(docs, learn=fold("doc_id", 7) != 2)
    return scored.select(
        "doc_id", (fold("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def toxicity_model(spark: SparkSession, tables_dir: str, max_rated: int = 100_000) -> toxicity.ToxicityModel:
    """Learned from the rated documents outside the held-out fourth, about ``max_rated`` at most."""
    ratings = _ratings(spark, tables_dir).select("doc_id", "toxic").where("toxic in (0, 1)")
    return toxicity.fit(rated_texts(read_table(spark, tables_dir, "documents"), ratings, max_rated))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's chance of being toxic, the verdict, and how many toxic passages it has."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity_model(spark, tables_dir))
    return scored.select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"), F.size("toxic_passages").alias("n_passages"),
    )


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in ten-word passages of a benchmark item, and in which items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, read_table(spark, tables_dir, "benchmark"), window=10)
    hits = found.select("digest", decontamination.covered(F.col("spans")).alias("hit"), "items")
    counted = docs.select("doc_id", F.md5("text").alias("digest"), F.size(decontamination.words(F.col("text"))).cast("long").alias("n_words"))
    n_hit = F.coalesce("hit", F.lit(0).cast("long"))
    copied = hot_keys_by_count(counted.groupBy("digest").count(), ["digest"], "count")
    return salted_join(counted, hits, ["digest"], ["doc_id"], copied, "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of each document's tokens in sequences of 2048, with a checksum of every piece."""
    pieces = packing.tokenize(read_table(spark, tables_dir, "documents"), tokenizer_file(), capacity=2048)
    light = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(light, capacity=2048)


def dialogue_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation from each participant's point of view, turn by turn, with what is to be learned."""
    return perspectives.rotate(read_table(spark, tables_dir, "conversations"))


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 4096) -> DataFrame:
    """Each document's size in bytes and in tokens, and whether it has more than ``limit`` tokens."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    )
    counted = token_counts.with_token_counts(docs, tokenizer_file("piece_bpe_32k.model"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def language_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.mine_phrases(read_table(spark, tables_dir, "documents"), top=2000, least=30)
