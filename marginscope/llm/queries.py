"""Queries that run the corpus operators with production settings on a directory of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, size, xxhash64

from marginscope.llm.embedding_dedup import find_embedding_duplicates
from marginscope.llm.licenses import scan_licenses
from marginscope.llm.line_dedup import dedup_lines
from marginscope.llm.mixing import MixPlan, cyclic_weights, plan_mix
from marginscope.llm.ngram_join import find_near_duplicate_groups
from marginscope.llm.packing import pack_documents
from marginscope.llm.quality import QualityModel, fit_quality_model
from marginscope.sources.files import read_table

MIN_QUALITY = 0.3
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set reserved for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train a quality model with documents labelled good as positives, excluding holdout labels."""
    trusted_df = read_table(spark, data_dir, "labels").where(
        (col("quality") == 1) & ~held_out()
    )
    return fit_quality_model(docs, trusted_df)


def plan_training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus size, with source weights 3, 1, 2 and at most two epochs."""
    return plan_mix(
        docs, cyclic_weights(docs, SOURCE_WEIGHTS), [MIX_BUDGET], MAX_EPOCHS
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the threshold."""
    docs = read_table(spark, data_dir, "documents")
    score = train_quality_model(spark, docs, data_dir).score(col("text"))
    scored_df = docs.select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-word sequences and return the position of each chunk.

    Documents linked by 80% overlap in five-word shingles never share a sequence. Rows with a null
    id use the hash of their text as their node id in the near-duplicate graph.
    """
    docs = read_table(spark, data_dir, "documents")
    node_id = coalesce(col("doc_id").cast("long"), xxhash64("text")).alias("node")
    nodes_df = docs.select(node_id, col("doc_id").alias("id"), "source", "text")
    groups_df = find_near_duplicate_groups(
        nodes_df,
        width=5,
        threshold=0.8,
        id_col="node",
        keep=["id", "source"],
        count_words=True,
    )
    return pack_documents(
        groups_df, id_col="id", cluster_col="component_id", size_col="n_words"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    allocations_df = plan_training_mix(read_table(spark, data_dir, "documents")).ledger(
        MIX_BUDGET
    )
    return allocations_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicates of earlier lines removed."""
    deduplicated_df = dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated_df.withColumn("n_removed", size("removed_lines").cast("long"))


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 90% overlap in three-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence notices found in each document."""
    licenses_df = scan_licenses(read_table(spark, data_dir, "documents"))
    return licenses_df.select("doc_id", "license", "dice", "matches")


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links and group, comparing only within its label."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), 0.98, group_col="label"
    )
