"""The text operators applied to a folder of tables, one function per result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import alignment, exact_index, language, large_item_packing, packing, phrases, repeats, simhash, term_fingerprints, toxicity, url_verdicts, word_tokens
from barlake.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file, in ``folder`` or the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from models of the labelled documents outside the held-out quarter."""
    docs = read_table(spark, folder, "documents")
    model = language.train(docs.where(language.fold() != 2))
    held_out = F.coalesce(language.fold("doc.doc_id") == 2, F.lit(False)).alias("held_out")
    return language.identify(docs, model).select("doc.doc_id", held_out, "language.*")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once all 400-byte strings that occur elsewhere are cut."""
    cleaned = repeats.remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", F.col("kept").alias("text"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of at most 2,048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def group_equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which document with the same text stays."""
    return exact_index.exact_groups(read_table(spark, folder, "documents")).drop("text_hash")


def group_near_texts(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its SimHash fingerprint and its group of near-duplicates."""
    return simhash.near_groups(read_table(spark, folder, "documents")).drop("text_hash")


#: Rules for hosts and the paths below them; the longest that fits an address decides.
URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels outside the held-out quarter."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.train(docs, read_table(spark, folder, "labels").where(language.fold() != 2))
    held_out = F.coalesce(language.fold("doc.doc_id") == 2, F.lit(False)).alias("held_out")
    scored = toxicity.score(docs.select("doc_id", "text"), model)
    return scored.select("doc.doc_id", held_out, "score").withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page is allowed or blocked, by rule or through another address of the same page."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_verdicts.judge(read_table(spark, folder, "pages"), rules)


def round_trip_words(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return word_tokens.digest_round_trips(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def fingerprint_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Term fingerprints of every document, of an edited copy, and how alike they are."""
    return term_fingerprints.compare_with_edits(read_table(spark, folder, "documents"))


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How every document's tokens align between a byte-level vocabulary and a piece vocabulary."""
    docs = read_table(spark, folder, "documents")
    return alignment.score_alignments(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def pack_whole_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in as few sequences of at most 1,024 tokens as possible, cutting only longer documents."""
    return large_item_packing.pack_whole_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of two or three words in each language of the documents."""
    return phrases.collocations(read_table(spark, folder, "documents"))
