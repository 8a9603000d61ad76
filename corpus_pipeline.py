"""The corpus pipeline: from raw documents to tokens, in stages that are each saved before the next one begins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import latent_search, line_templates, pieces, queries, simhash, toxicity
from roadlens.session import scratch_path
from roadlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier chain, trained on the labelled ones, does not hold to be toxic."""
    chain = toxicity.fit_chain(docs, queries.toxicity_labels(read_table(spark, sf_dir, "labels")), ["junk", "toxic"])
    return toxicity.score(docs, chain, into="_chances").where("_chances.toxic <= 0.5").drop("_chances")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that one with a smaller id has too."""
    cleaned = line_templates.drop_repeated_lines(docs).drop("dropped_lines")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    # Ids can be missing or repeat. The text's hash beside them tells groups apart; rows that agree in both are copies.
    keyed = docs.withColumn("_key", F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("content")))
    groups = simhash.near_duplicates(keyed, id_col="_key")
    kept = groups.where(F.col("_key") == F.col("component_id")).select("_key")
    single = keyed.groupBy("_key").agg(F.min(F.struct(*docs.columns)).alias("_row"))
    return single.join(kept, "_key", "left_semi").select("_row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark passage."""
    # Ids can be missing or repeat, so a document is known by its text as well.
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    leaks = latent_search.find_passages(keyed, read_table(spark, sf_dir, "benchmark"), id_col="_key")
    return keyed.join(leaks.select("_key"), "_key", "left_anti").select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's pieces, and the text as they give it back."""
    vocabulary = pieces.load_pieces(queries.tokenizer_file("piece_bpe_32k.model"))
    encoded = pieces.encode_and_decode(docs, vocabulary, decoded_col="text")
    return encoded.select("doc_id", "lang", "source", "token_ids", "text", F.size("token_ids").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; what each keeps is saved in the session's shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"pipeline-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
