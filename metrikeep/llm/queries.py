"""Queries that run the corpus operators on a folder of tables and return metrics per input row.

The tables are `documents` (doc_id, text), `labels` (doc_id, toxic), `benchmark` (item_id, text)
and `pages` (page_id, url, html). Vocabularies are loaded from `tokenizer_dir`, which defaults to
the `TOKENIZER_DIR` environment variable.
"""

from __future__ import annotations

import os
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrikeep.llm import byte_bpe, quality, toxicity
from metrikeep.llm.decontamination import mark_contamination
from metrikeep.llm.frames import in_fold, repartition_if_needed, utf8_bytes
from metrikeep.llm.language_model import score_documents
from metrikeep.llm.near_duplicates import duplicate_classes
from metrikeep.llm.pieces import ids_as_bytes
from metrikeep.llm.repeated_spans import (
    PASSAGE_BYTES,
    WINDOW_BYTES,
    bytes_outside_spans,
    covered_size,
    mark_spans_by_length,
)
from metrikeep.llm.text_encoder import TextEncoder
from metrikeep.llm.token_files import TokenFiles
from metrikeep.llm.warc import WarcCollection
from metrikeep.sources.database import Database
from metrikeep.sources.scratch import materialize, new_folder

SQL_FOLDER = Path(__file__).parent / "sql"

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0

# The fold (one of five) held out from each model's training data.
TOXICITY_TEST_FOLD = 0
LANGUAGE_TEST_FOLD = 1


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing every repeated 400-byte substring.

    Fifty-word passages are usually shorter than that and are retained. `n_passage_bytes` covers
    these too: it counts the bytes in repeated substrings of at least 250 bytes, removed or not.
    """
    documents = repartition_if_needed(_read_texts(spark, data_dir))
    marked = mark_spans_by_length(documents, [PASSAGE_BYTES, WINDOW_BYTES])
    passages = F.col("spans")[PASSAGE_BYTES]
    removed = F.col("spans")[WINDOW_BYTES]
    return marked.select(
        "doc_id",
        F.octet_length(utf8_bytes()).cast("bigint").alias("n_bytes"),
        covered_size(removed).alias("n_removed"),
        F.size(removed).cast("bigint").alias("n_spans"),
        F.sha2(bytes_outside_spans(utf8_bytes(), removed), 256).alias("kept_sha256"),
        covered_size(passages).alias("n_passage_bytes"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a class of exact and near duplicates."""
    return duplicate_classes(_read_texts(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark: matched words and items."""
    benchmark = Database(spark, data_dir).read("benchmark")
    return mark_contamination(_read_texts(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as indexed WARC archives, read them back, and return per-record metadata."""
    collection = WarcCollection(spark, new_folder(spark, "warc"))
    collection.write(Database(spark, data_dir).read("pages"), datetime.now(UTC))
    return collection.pages(collection.index()).select(
        "page_id",
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text with byte-level BPE, and return digests of both results."""
    vocabulary = load_multilingual_vocabulary(tokenizer_dir)
    encoded = byte_bpe.encode(
        repartition_if_needed(_read_texts(spark, data_dir)), vocabulary
    )
    return byte_bpe.decode(encoded, vocabulary).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(ids_as_bytes("ids"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read them for each document's offset and checksum."""
    encoder = TextEncoder(_vocabulary_file(TOKENIZER_FILE, tokenizer_dir))
    files = TokenFiles(spark, new_folder(spark, "tokens"))
    files.write(_read_texts(spark, data_dir), encoder, END_ID)
    return files.read().select(
        "doc_id",
        "start",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.crc32(ids_as_bytes("ids")).alias("ids_crc32"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels of four of five folds."""
    documents = repartition_if_needed(_read_texts(spark, data_dir))
    return toxicity.score_toxicity(
        documents, train_toxicity_model(documents, data_dir)
    ).select(
        "doc_id",
        in_fold(TOXICITY_TEST_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the quality metrics, then apply the base and prose policies."""
    documents = repartition_if_needed(_read_texts(spark, data_dir))
    metrics = materialize(quality.compute_quality_metrics(documents), "quality-ledger")
    return quality.apply_policy(metrics, quality.PROSE_POLICY).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE_POLICY.keeps()).alias("base_failed"),
        "kept",
        "failures",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability from a trigram model trained on four of five folds."""
    scored = score_documents(
        _read_texts(spark, data_dir), held_out=in_fold(LANGUAGE_TEST_FOLD)
    )
    train_tokens = F.lit(scored.training.n_tokens).cast("bigint").alias("train_tokens")
    return scored.scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def train_toxicity_model(documents: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled `documents`, excluding the test fold."""
    labels = Database(documents.sparkSession, data_dir).read("labels")
    return toxicity.train_toxicity(
        documents, labels.where(~in_fold(TOXICITY_TEST_FOLD))
    )


def load_multilingual_vocabulary(
    tokenizer_dir: str | None = None,
) -> byte_bpe.Vocabulary:
    return byte_bpe.Vocabulary(_vocabulary_file(RANKS_FILE, tokenizer_dir))


def _vocabulary_file(name: str, tokenizer_dir: str | None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Database(spark, data_dir).read("documents").select("doc_id", "text")
