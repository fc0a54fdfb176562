"""Training corpus in five steps: quality filters, near duplicates, source mix and token ids.

Every stage is a function of (session, documents, folder of the tables) and returns the documents it keeps, or changes.
``run`` applies them in order and writes each result before the next one starts, so a lost executor costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradebook.llm import jobs, mixing, near_dedup, quality_classifier, quality_rules, sentencepieces, statistics
from gradebook.llm.texts import stage, table


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier, fitted on all labelled ones, rejects."""
    counts = stage(statistics.document_counts(docs), "document-counts")
    return quality_classifier.keep_good(docs, quality_classifier.fit(counts, table(spark, sf_dir, "labels")))


def apply_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the fixed quality rules or the learned trees.

    The trees are fitted on all labelled documents: those that reached this stage are nearly all good ones, from which
    nothing can be learned. Texts are counted where they are read, and only their counts are joined with the labels.
    """
    counts = stage(statistics.document_counts(table(spark, sf_dir, "documents")), "document-counts")
    return quality_rules.keep_good(docs, quality_rules.fit(counts, table(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group whose five-word shingles are at least 80% alike.

    If ids are missing or repeated, rows are told apart by numbers of their own; copies of a row with an id go, too.
    """
    if not docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        rows = stage(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
        kept = near_dedup.near_duplicates(rows, key="_row").where("kept").select("_row")
        rows = rows.join(kept, "_row", "left_semi").select(*docs.columns)
        return rows.where("doc_id is not null").dropDuplicates(["doc_id", "text"]).union(rows.where("doc_id is null"))
    kept = near_dedup.near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Brings domains and languages to their target weights. Those with too little text repeat it, told apart by ``epoch``."""
    return mixing.mix(docs, jobs.tree_levels(), jobs.MIX_WEIGHTS, epochs=jobs.MIX_EPOCHS)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes every text and adds its token ids with their byte spans."""
    return sentencepieces.encode(docs, jobs.piece_model())


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_rules),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("sentencepiece encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
