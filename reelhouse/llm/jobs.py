"""Corpus jobs over a folder of Parquet tables, one function per query.

Each takes the session and the folder, and returns one row per document
unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.collocations import collocations
from reelhouse.llm.digest_index import find_copies
from reelhouse.llm.jaccard_join import jaccard_groups
from reelhouse.llm.licence_scan import scan_licences
from reelhouse.llm.line_dedup import drop_repeated_lines
from reelhouse.llm.ngram_model import score_texts
from reelhouse.llm.packing import pack_documents
from reelhouse.llm.phrase_index import contamination
from reelhouse.llm.quality_rules import judge_quality
from reelhouse.llm.secret_ledger import secret_findings
from reelhouse.llm.token_alignment import align_tokenizers
from reelhouse.llm.toxicity import toxicity_scores
from reelhouse.sources.storage import job_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, fixed by its id; a missing id falls into none."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(-1))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names or quotes."""
    return scan_licences(_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of each document under a model of six sevenths of them."""
    return score_texts(_table(spark, folder, "documents").withColumn("held_out", _fold(7) == 2))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word shingles."""
    return jaccard_groups(_table(spark, folder, "documents"), shingle_words=3, percent=90)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of each document's pieces in training sequences, a row per piece."""
    return pack_documents(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages that each document holds."""
    return contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document and where they stand."""
    return secret_findings(_table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, by a model that never sees the labels of one fold in five."""
    labels = _table(spark, folder, "labels").where(_fold(5) != 0)
    scores = toxicity_scores(_table(spark, folder, "documents"), labels)
    return scores.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of each document and whether the learned rules keep it."""
    return judge_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without lines that an earlier one holds."""
    return drop_repeated_lines(_table(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str, index_dir: str | None = None) -> DataFrame:
    """Which documents repeat another text, new documents being held against the index in ``index_dir``.

    Without a folder the documents start an index of their own.
    """
    return find_copies(_table(spark, folder, "documents"), index_dir or job_dir(spark, "digest_index"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in each document."""
    return align_tokenizers(_table(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of two or three words in each language, a row per phrase."""
    return collocations(_table(spark, folder, "documents"))
