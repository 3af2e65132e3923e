"""Jobs that run the corpus operators with production settings on a directory of Parquet tables."""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from matchmill.llm.block_classifier import train_block_classifier
from matchmill.llm.credentials import find_secrets
from matchmill.llm.embeddings import near_duplicate_vectors
from matchmill.llm.extraction import extract_main_text
from matchmill.llm.language import train_language_model
from matchmill.llm.minhash import near_duplicate_classes
from matchmill.llm.mixing import MixConfig, Source, plan_mix
from matchmill.llm.packing import estimate_piece_count, pack_pieces
from matchmill.llm.quality import train_quality_model
from matchmill.llm.substrings import remove_repeated_passages
from matchmill.llm.tokens import token_pieces

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1


def _cyclic_weights(sources: Sequence[Source]) -> list[float]:
    return list(islice(cycle([3, 1, 2]), len(sources)))


TRAINING_MIX = MixConfig(_cyclic_weights, scale=1.5, most_repeats=2)


def tokenizer_file(folder: str | None = None) -> str:
    """Return the path to the production tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``: ``documents``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages found in earlier documents, and report word counts and a digest of each remaining text."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a block classifier on pages that mark up their main content, and extract the main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = extract_main_text(pages, train_block_classifier(pages))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the embeddings of each label into connected components of near duplicates."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents into clusters of exact and near duplicates."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secret spans, with counts by kind and a digest that excludes weak matches."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        sha2(format_spans(F.filter("spans", lambda span: ~span.weak)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on an 80% split, and predict the language of every document."""
    documents = read_table(spark, data_dir, "documents")
    fold = crc32(col("doc_id").cast("string")) % 5
    predictions = train_language_model(documents.filter(fold != 0)).predict(documents)
    return predictions.select(
        "doc_id", fold.eqNullSafe(0).alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality scorer on heuristic labels, and score every document."""
    documents = read_table(spark, data_dir, "documents")
    return train_quality_model(documents).score(documents)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into training sequences, replacing each piece's token ids with a checksum."""
    documents = read_table(spark, data_dir, "documents")
    pieces = token_pieces(
        documents, tokenizer_file(tokenizer_dir), END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    pieces = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_pieces(
        pieces, SEQUENCE_TOKENS, estimate_piece_count(documents, SEQUENCE_TOKENS)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to sample from each document for the training mix."""
    return plan_mix(read_table(spark, data_dir, "documents"), TRAINING_MIX)
