"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output, and the source table directory.
All stages except the last preserve their input columns, including arbitrary extra columns.
Every stage processes texts without truncation, treats thresholds as inclusive, and returns an
empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from marginscope.llm.frames import unique_column_name
from marginscope.llm.line_dedup import dedup_lines
from marginscope.llm.ngram_join import drop_near_duplicates
from marginscope.llm.packing import pack_documents
from marginscope.llm.queries import (
    MIN_QUALITY,
    MIX_BUDGET,
    train_quality_model,
    plan_training_mix,
)
from marginscope.llm.words import WORD_PATTERN
from marginscope.sources.files import read_table
from marginscope.sources.scratch import stage


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier, including all with no words.

    The score depends only on the text, so duplicate rows and nulls in other columns have no effect.
    """
    return docs.where(
        train_quality_model(spark, docs, sf_dir).score(col("text")) >= MIN_QUALITY
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that lose all words.

    ``n_chars`` is recomputed for modified texts. Rows with no removed lines, such as those with a
    null text or id, pass through unchanged. Duplicate rows get the same result.
    """
    removed_col = unique_column_name(docs, "removed_lines")
    is_unchanged = size(removed_col) == 0
    deduped_df = dedup_lines(docs, removed_col=removed_col).where(
        is_unchanged | col("text").rlike(WORD_PATTERN)
    )
    length = when(is_unchanged, col("n_chars")).otherwise(F.length("text"))
    return deduped_df.withColumn("n_chars", length).drop(removed_col)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (at least 80% five-word shingle similarity), keeping the smallest id.

    Rows with no words or a null id never match and are kept. Duplicate rows get the same result.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so each source meets its target share of words.

    Null counts as a separate source and null text as zero words. Duplicate rows are sampled alike.
    """
    return plan_training_mix(docs).documents(MIX_BUDGET)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into sequences, separating copies and chunks from the same source.

    A text with no words yields one row with no sequence. A null source never causes a conflict.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs
