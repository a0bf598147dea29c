"""From raw documents to training tokens.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps;
the last one returns their tokens.  ``run`` writes every stage's result as a
Parquet table and reads it again, so a failure repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm import bpe, mixing, quality, similar, toxicity
from ledgerwatch.llm.jobs import tokenizer_file
from ledgerwatch.session import materialize
from ledgerwatch.sources.tables import read_table


def _with_document(docs: DataFrame) -> DataFrame:
    """Add each row as one column, so that its columns cannot clash with those of an operator."""
    return docs.select("text", "lang", "source", F.struct(*docs.columns).alias("document"))


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels"), ~toxicity.held_out())
    return toxicity.score(_with_document(docs), model, keep=("document",)).where("score < 0.5").select("document.*")


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents outside the limits of their language and source."""
    limits = materialize(quality.adaptive_limits(quality.text_measures(docs)), "quality-limits")
    # Measuring again costs less than moving every text to its verdict.
    measures = quality.text_measures(_with_document(docs), keep=("lang", "source", "document"))
    return quality.judge(measures, limits).where("kept").select("document.*")


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of exact and near copies, and one row of each id."""
    docs = similar.one_row_per_id(docs)
    firsts = similar.similar_documents(docs).where("component_id = doc_id").select("doc_id")
    return docs.join(firsts, "doc_id", "left_semi")


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that each source has its share of the words."""
    taken = mixing.mix_documents(docs).where("copies > 0").select(
        F.col("doc_id").alias("_taken_id"), F.col("source").alias("_taken_source"), F.col("copies").alias("_copies")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("_taken_id")) & F.col("source").eqNullSafe(F.col("_taken_source"))
    return docs.join(taken, same).select(
        *docs.columns, F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_copy")).drop("_copy")


def training_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token numbers of every document."""
    return bpe.encode(docs, bpe.read_vocabulary(tokenizer_file()))


STAGES = [
    ("toxicity", without_toxic),
    ("quality rules", good_quality),
    ("n-gram Jaccard join", without_copies),
    ("source mix", mixed_sources),
    ("BPE encoding", training_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
