"""Corpus preparation: from raw documents to tokenised, clean ones.

Stages, each on what the one before kept:

1. quality rules: documents that fail the rules go;
2. line dedup: lines that an earlier document holds too go, documents stay;
3. similarity join: of each group of near-duplicates the first document stays;
4. decontamination: documents that contain benchmark passages go;
5. byte-level BPE: token counts and digests of the documents left.

Every stage takes ``(spark, docs, folder)``.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.decontamination import contamination
from salesmart.llm.line_dedup import drop_shared_lines
from salesmart.llm.quality import keep_good_texts
from salesmart.llm.similarity_join import similar_groups
from salesmart.llm.tables import read_table
from salesmart.llm.transducer import default_vocabulary, encode_texts
from salesmart.operators.materialise import materialise


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the rules on length and repetition."""
    return keep_good_texts(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, each without the lines of earlier ones; ``n_chars`` follows the text."""
    kept = drop_shared_lines(docs).select(*docs.columns)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def similarity_join(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group; documents without words all stay."""
    groups = similar_groups(docs, count_links=False)
    dropped = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a telling share of benchmark words."""
    found = contamination(docs, read_table(spark, folder, "benchmark"))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def byte_level_bpe(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes per document."""
    return encode_texts(docs, default_vocabulary())


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("similarity_join", similarity_join),
    ("decontamination", decontamination),
    ("byte_level_bpe", byte_level_bpe),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result to the shared work folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, folder), name)
    return docs
