"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=CHECKPOINT_DIR corpus_pipeline.py DATA_DIR OUTPUT_DIR

Every stage except the last returns the ``documents`` schema. Its output is checkpointed as Parquet and read
back, so losing an executor only recomputes the current stage. Extra columns are passed through regardless of
name, texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from matchmill.llm.credentials import redact_secrets
from matchmill.llm.minhash import drop_near_duplicates
from matchmill.llm.mixing import mix_sources
from matchmill.llm.packing import pack_documents
from matchmill.llm.quality import train_quality_model
from matchmill.llm.queries import (
    END_OF_DOCUMENT,
    SEQUENCE_TOKENS,
    TRAINING_MIX,
    read_table,
    tokenizer_file,
)
from matchmill.operators.checkpoints import materialize, scratch_tables
from matchmill.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the same input. Also drops null and blank texts."""
    return train_quality_model(docs).keep_good(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the smallest id from each group."""
    return drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets with a placeholder and update ``n_chars`` for modified texts. No rows are dropped."""
    return redact_secrets(docs, length_column="n_chars")


def weigh_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match the source weights. Copies keep their ``doc_id``.

    Null is treated as a separate source, and texts with no words are dropped.
    """
    return mix_sources(docs, TRAINING_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a sequence.

    Duplicates are packed separately. A null or empty text produces only the end-of-document token.
    """
    return pack_documents(docs, tokenizer_file(), END_OF_DOCUMENT, SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each),
    ("secret_scan", hide_secrets),
    ("source_mixing", weigh_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, then delete the intermediate tables."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as checkpoint:
        for _, stage in intermediate_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents.parquet into packed training sequences."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
