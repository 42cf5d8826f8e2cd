"""Preprocess raw documents into token IDs for language model training.

    python corpus_pipeline.py --source /data/corpus --target /data/tokens --cores 8

Each stage consumes the full output of the previous one. Every stage processes texts without
truncation, accepts null or duplicate IDs, and returns an empty result for empty input. All stages
except the last preserve the input columns, regardless of their names, and any nulls in them.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrikeep.llm import byte_bpe
from metrikeep.llm.decontamination import drop_contaminated
from metrikeep.llm.frames import repartition_if_needed, utf8_bytes
from metrikeep.llm.near_duplicates import drop_near_duplicates
from metrikeep.llm.queries import load_multilingual_vocabulary, train_toxicity_model
from metrikeep.llm.repeated_spans import PASSAGE_BYTES, remove_repeated_spans
from metrikeep.llm.toxicity import drop_toxic
from metrikeep.session import build_session
from metrikeep.sources.database import Database
from metrikeep.sources.scratch import materialize, workspace


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on `labels`.

    All rows are kept if there are no toxic labels. Null and empty texts are treated as non-toxic,
    and duplicate rows are kept or dropped together.
    """
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest ID per group.

    Null IDs sort last, and a hash of the text breaks ties. Null and empty texts form one group.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long spans that occur more than once, and update `n_chars` to match.

    Documents made up entirely of such spans are dropped, including duplicate rows that reach the
    minimum span length. Null, empty and shorter texts are unchanged.
    """
    deduplicated_df = remove_repeated_spans(docs, PASSAGE_BYTES)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return deduplicated_df.withColumn("n_chars", F.coalesce(n_chars, "n_chars"))


def reject_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a `benchmark` item, or all of a shorter item.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, Database(spark, sf_dir).read("benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents with byte-level BPE and return (doc_id, n_tokens, ids, round_trips).

    `round_trips` is true if the token IDs decode to the original bytes. Null and empty texts
    produce no tokens, and duplicate rows produce identical tokens.
    """
    vocabulary = load_multilingual_vocabulary()
    encoded_df = byte_bpe.encode(docs.select("doc_id", "text"), vocabulary)
    return byte_bpe.decode(encoded_df, vocabulary).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        (F.col("decoded") == utf8_bytes()).alias("round_trips"),
    )


PIPELINE_STAGES = [
    ("toxicity", reject_toxic),
    ("near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", reject_contaminated),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`, storing each result as Parquet in the shared folder."""
    docs = repartition_if_needed(Database(spark, sf_dir).read("documents"))
    *filter_stages, (last_name, last_stage) = PIPELINE_STAGES
    with workspace(spark, "corpus-pipeline") as save:
        for name, stage in filter_stages:
            docs = save(stage(spark, docs, sf_dir), name)
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--source", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--target", required=True, help="new folder for the token ids, as Parquet"
    )
    parser.add_argument(
        "--cores", type=int, help="run on this machine with so many cores"
    )
    args = parser.parse_args()
    run(build_session(args.cores), args.source).write.parquet(args.target)


if __name__ == "__main__":
    main()
