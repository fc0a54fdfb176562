"""Entry points ``job(spark, root)`` of the corpus operators over the tables under ``root``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradebook.llm import (
    alignment,
    byte_pairs,
    centroids,
    fingerprints,
    html_extraction,
    licences,
    mixing,
    near_dedup,
    prediction,
    quality_classifier,
    quality_rules,
    sentencepieces,
    statistics,
    token_counts,
)
from gradebook.llm.texts import stage, table


def classify_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labelled ones."""
    counts = stage(statistics.document_counts(table(spark, root, "documents")), "document-counts")
    out = quality_classifier.held_out(F.col("doc_id"))
    model = quality_classifier.fit(counts.where(~out), table(spark, root, "labels"))
    scored = quality_classifier.score(counts, model)
    return scored.select("doc_id", out.alias("held_out"), "score", "predicted")


def apply_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every document and whether it passes the fixed rules and the learned trees."""
    counts = stage(statistics.document_counts(table(spark, root, "documents")), "document-counts")
    model = quality_rules.fit(counts, table(spark, root, "labels"))
    return quality_rules.judge_counts(counts, model).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def find_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles are at least 80% alike."""
    return near_dedup.near_duplicates(table(spark, root, "documents"), words=2)


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, and how alike it finds an edited copy and the next document."""
    return fingerprints.compare_edits(table(spark, root, "documents"))


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Checksums of the SentencePiece ids of every document and of the text they decode to."""
    return sentencepieces.round_trips(table(spark, root, "documents"), piece_model())


def byte_pair_ranks() -> str:
    """The byte-level rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_byte_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Checksums of the byte-level BPE ids of every document and of the bytes they decode to."""
    return byte_pairs.round_trips(table(spark, root, "documents"), byte_pair_ranks())


def align_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a SentencePiece model line up in every document."""
    byte_level = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return alignment.score_links(table(spark, root, "documents"), byte_level, piece_model()).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def cluster_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen clusters of the embeddings, with exact integer distances."""
    return centroids.cluster_vectors(table(spark, root, "embeddings"))


def score_language(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is under a language model of nine tenths of the corpus."""
    docs = table(spark, root, "documents")
    out = quality_classifier.held_out(F.col("doc_id"), folds=10, fold=0)
    scored = prediction.score_documents(docs, ~out)
    return scored.select("doc_id", out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every web page."""
    return html_extraction.extract(table(spark, root, "pages"))


def count_section_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, by line."""
    return token_counts.section_tokens(table(spark, root, "documents"), byte_pair_ranks())


def tree_levels() -> list[Column]:
    """Domain, language and source. The domain says whether a source is one of the large crawls (numbers below ten)."""
    crawl = F.regexp_extract("source", r"(\d+)$", 1).try_cast("int") < 10
    return [F.when(crawl, "crawl").otherwise("curated"), F.col("lang"), F.col("source")]


MIX_WEIGHTS = {("crawl",): 0.5, ("curated",): 0.5,
               **{(d, lang): w for d in ("crawl", "curated") for lang, w in (("en", 0.55), ("de", 0.15), ("fr", 0.15), ("es", 0.15))}}
MIX_EPOCHS = 2


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Which documents to train on, and in which epoch, to meet the target weights with as many words as there are."""
    docs = table(spark, root, "documents")
    return mixing.mix(docs, tree_levels(), MIX_WEIGHTS, epochs=MIX_EPOCHS).select("doc_id", "lang", "source", "epoch")


def scan_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in every document, with their families."""
    docs = table(spark, root, "documents")
    return licences.scan(docs, licences.fit(spark, docs))
