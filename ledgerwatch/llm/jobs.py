"""Corpus jobs of ``(spark, data_dir)``: each applies one operator to a whole table of the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm import alignment, bpe, html_text, language, mixing, quality, similar, token_counts, toxicity, urls, warc
from ledgerwatch.session import materialize
from ledgerwatch.sources.tables import read_table


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is toxic, learnt from ``labels`` outside the held-out fifth."""
    return toxicity.toxicity_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of each document and whether it passes the rules of its language and source."""
    return quality.quality_verdicts(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    copies = mixing.mix_documents(read_table(spark, data_dir, "documents"))
    return copies.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block or allow every page address.

    The last number of an address names its document; documents labelled as poor
    or toxic make it an example of a blocked address.
    """
    pages = read_table(spark, data_dir, "pages")
    labels = read_table(spark, data_dir, "labels")
    number = F.expr("try_cast(regexp_extract(url, '/([0-9]+)[^/0-9]*/?[^/]*$', 1) AS BIGINT)")
    bad = (F.coalesce("quality", F.lit(1)) == 0) | (F.coalesce("toxic", F.lit(0)) == 1)
    labelled = pages.select("url", number.alias("doc_id")).join(labels, "doc_id").select("url", bad.alias("blocked"))
    return urls.judge_urls(pages, labelled)


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every page, with documents of known language as examples."""
    return language.identify(read_table(spark, data_dir, "pages"), read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives, read them back and describe each record's payload."""
    pages = read_table(spark, data_dir, "pages").select(
        F.col("page_id").alias("record_id"), F.col("url").alias("uri"), F.encode("html", "UTF-8").alias("payload"))
    records = warc.read_archives(spark, warc.archive_pages(pages)).where("is_last")
    whole = F.col("record_type") == "response"
    return records.select(
        F.col("record_id").alias("page_id"), F.when(whole, F.col("bytes_so_far")).otherwise(F.col("declared_bytes")).alias("payload_bytes"),
        F.when(whole, F.col("digest_so_far")).otherwise(F.col("declared_digest")).alias("payload_digest"), "record_type", "refers_to")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document; digests stand for the token numbers and the decoded text."""
    vocabulary = bpe.read_vocabulary(tokenizer or tokenizer_file())
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    return decoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("tokens", ","), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, bpe.read_vocabulary(tokenizer or tokenizer_file()))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their five-word runs."""
    return similar.similar_documents(read_table(spark, data_dir, "documents"))


def aligned_documents(spark: SparkSession, data_dir: str, first: str | None = None, second: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, and how common its links are in the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", F.monotonically_increasing_id().alias("row_id"))
    with open(second or tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    digest = F.when(F.col("n_groups") == 0, "").otherwise(F.sha2("groups", 256))
    aligned = materialize(alignment.align(docs, bpe.read_vocabulary(first or tokenizer_file()), model)
                          .withColumn("groups_sha256", digest).drop("groups"), "aligned-tokens")
    weighed = alignment.weigh_links(aligned, materialize(alignment.link_counts(aligned), "link-counts"))
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
