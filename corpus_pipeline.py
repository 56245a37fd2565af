"""From raw documents to packed training sequences, in five stages.

Every stage takes all that the one before kept, is written as Parquet in the session's
shared folder, and is read again for the next. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import decontamination, jobs, line_dedup, packing, simhash, toxicity
from ledgerlens.session import job_dir, run_id
from ledgerlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without the documents that the toxicity model rejects."""
    scored = toxicity.score(docs, jobs.toxicity_model(spark, tables_dir))
    return scored.where(scored["toxicity"] < jobs.TOXIC_FROM).drop("toxicity", "toxic_passages")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without the lines that ten or more documents share. Documents stay, also those left empty."""
    return line_dedup.drop_shared_lines(docs, line_dedup.revise(None, docs, min_docs=10)).drop("n_lines", "n_dropped")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, radius=2)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without the documents that hold ten consecutive words of a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"), window=10)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids, in pieces with their places in sequences of 2048."""
    return packing.pack(packing.tokenize(docs, jobs.tokenizer_file(), capacity=2048), capacity=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir`` and return the packed sequences."""
    folder = job_dir(spark, "corpus", run_id())
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
