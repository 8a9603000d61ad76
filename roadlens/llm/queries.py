"""Corpus jobs over a folder of landed tables, with the parameters they run with in production."""

from __future__ import annotations

import os
import zlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import direct_codes, host_reputation, latent_search, line_templates, near_vectors, pieces, quality, shards, simhash, source_divergence, token_counts, toxicity
from roadlens.session import ensure_checkpoint_dir, scratch_path
from roadlens.sources.tables import read_table

TOKEN_LIMIT = 512
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def tokenizer_file(name: str) -> str:
    """A file of the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item's passage, copied or paraphrased, with the item."""
    return latent_search.find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def toxicity_labels(labels: DataFrame) -> DataFrame:
    """The chain's categories in order: junk, then toxic."""
    return labels.select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its probabilities of being junk and toxic, and whether it is rejected as toxic."""
    docs = read_table(spark, tables_dir, "documents")
    chain = toxicity.fit_chain(docs, toxicity_labels(read_table(spark, tables_dir, "labels")), ["junk", "toxic"])
    return (toxicity.score(docs.select("doc_id", "text"), chain)
            .select("doc_id", "chances.junk", "chances.toxic", (F.col("chances.toxic") > 0.5).alias("rejected")))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces, and the text that decoding them gives."""
    vocabulary = pieces.load_pieces(tokenizer_file("piece_bpe_32k.model"))
    decoded = pieces.encode_and_decode(read_table(spark, tables_dir, "documents").select("doc_id", "text"), vocabulary)
    return decoded.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", "decoded", F.col("decoded").eqNullSafe(F.col("text")).alias("exact"))


def token_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' tokens to a file, read it back, and list where each document is with a checksum of its ids."""
    path = scratch_path(spark, "tokens")
    direct_codes.write_tokens(read_table(spark, tables_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return direct_codes.read_documents(spark, path, "ids_crc32 long", lambda ids: (zlib.crc32(ids.astype("<u4").tobytes()),))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one has too, and how many it lost."""
    return line_templates.drop_repeated_lines(read_table(spark, tables_dir, "documents")).select("doc_id", "text", "dropped_lines")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard of 16 and its place there; copies share a shard and shards are nearly equal in bytes."""
    sharded = shards.with_shards(read_table(spark, tables_dir, "documents").select("doc_id", "text"), 16)
    digest = sharded.select("doc_id", shards.text_size(F.col("text")).alias("size"),
                            F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"), "shard")
    return (shards.with_slots(digest, ["doc_id", "text_crc32"])
            .select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")))


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector with its number of near-duplicates, its group, and whether it stands for the group."""
    return near_vectors.near_vectors(read_table(spark, tables_dir, "embeddings"))


def near_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and its group of near-duplicates."""
    groups = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def page_heading(text: Column) -> Column:
    """The heading that a page made of ``text`` has: the first line in HTML's escapes, cut at 60 characters."""
    heading = F.substring(F.substring_index(text, "\n", 1), 1, 60)
    for plain, escaped in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        heading = F.replace(heading, F.lit(plain), F.lit(escaped))
    return F.trim(F.substring(heading, 1, 60))


def labelled_pages(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``pages`` with ``bad``: 1 where the document taken from the page is labelled junk or toxic, 0 where it is neither.

    A page's heading is the first line of its document. Where several documents
    have the same, most of their labels decide.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    outcome = F.greatest(1 - F.col("quality"), F.col("toxic"))
    outcomes = (docs.select("doc_id", page_heading(F.col("text")).alias("heading")).join(labels.select("doc_id", outcome.alias("bad")), "doc_id")
                .groupBy("heading").agg((F.avg("bad") > 0.5).cast("int").alias("bad")).checkpoint())  # beside a saved table, pages that share a heading can be split
    heading = F.trim(F.regexp_extract("html", "<h1>([^<]*)</h1>", 1))
    return pages.select("page_id", "url", heading.alias("heading")).join(outcomes, "heading", "left").drop("heading")


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host and path, the rule that fits its URL, and whether it is allowed or blocked."""
    pages = labelled_pages(*(read_table(spark, tables_dir, t) for t in ("pages", "documents", "labels")))
    return host_reputation.judge_urls(pages, F.col("bad"), URL_RULES).select("page_id", "host", "path", "rule", "verdict", "rate", "bound")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's bytes and tokens, and whether it has more than 512 tokens."""
    counts = token_counts.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, learned from four fifths of the labels; ``held_out`` marks the ids of the other fifth."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    voters = quality.fit_neighbours(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = quality.score(docs.select("doc_id", "text"), voters)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every source of a language: how far each other source is from it, and the words that mark it."""
    return source_divergence.compare_sources(read_table(spark, tables_dir, "documents"))
