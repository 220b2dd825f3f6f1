"""Predefined queries that run each operator on a directory of tables, replacing large outputs with digests."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tillflow.llm import bpe, chat, class_lm, packing, quality_classifier, toxicity
from tillflow.llm.corpus import select_texts, with_unique_ids
from tillflow.llm.exact_dedup import DOCUMENT_COLUMNS, dedup_job, read_duplicate_groups
from tillflow.llm.minhash import SimilarityConfig
from tillflow.llm.near_dedup import find_near_duplicates
from tillflow.llm.quality_rules import apply_rules
from tillflow.llm.substring_dedup import remove_repeats
from tillflow.session import new_work_path
from tillflow.sources.tables import ParquetTable

VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
# Classifiers predict label 1 for scores at or above this threshold.
DECISION_THRESHOLD = 0.3


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_word_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the vocabulary used by these queries. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return bpe.Vocabulary.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at an 85% similarity threshold."""
    return find_near_duplicates(
        read_table(spark, data_dir), SimilarityConfig(percent=85)
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return bpe.encode(
        read_table(spark, data_dir), load_word_vocabulary(), with_decoded=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the quality rules."""
    return apply_rules(read_table(spark, data_dir)).drop("rejected_by")


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum of its token ids."""
    docs = read_table(spark, data_dir)
    return packing.pack_documents(
        docs,
        load_word_vocabulary(),
        END_OF_DOCUMENT_ID,
        payload=["crc32(ids) AS ids_crc32"],
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many bytes of each document duplicate earlier documents, with a digest of the remaining bytes."""
    removed_bytes = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return remove_repeats(read_table(spark, data_dir)).select(
        "doc_id",
        col("n_bytes").cast("long"),
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Return sizes and digests of each conversation's turns and training targets, parsed from its training examples."""
    formatted_turns = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return chat.parse_training_examples(
        chat.build_training_examples(conversations)
    ).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(formatted_turns, ""), 256).alias("turns_sha256"),
        length("trained_text").cast("long").alias("loss_chars"),
        sha2("trained_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class-based language model trained on six of seven folds.

    Documents with a surrogate id are assigned a fold by that id, so the training and ``held_out`` sets never overlap.
    """
    docs = with_unique_ids(select_texts(read_table(spark, data_dir)))
    held_out = _in_fold(2, of=7)
    model = class_lm.train(docs.filter(~held_out))
    return class_lm.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, using a classifier trained on 80% of the labels."""
    docs = read_table(spark, data_dir)
    held_out = _in_fold(0, of=5)
    weights = quality_classifier.train(
        docs, read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return _select_predictions(quality_classifier.score(docs, weights), held_out)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, computed by a stateful streaming job."""
    documents = ParquetTable(f"{data_dir}/documents.parquet", DOCUMENT_COLUMNS)
    return read_duplicate_groups(
        dedup_job(spark, documents, new_work_path(spark, "exact-dedup")).run()
    ).drop("first_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, using a classifier trained on 75% of the labels."""
    docs = read_table(spark, data_dir)
    held_out = _in_fold(2, of=4)
    model = toxicity.train(
        docs, read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _select_predictions(
        toxicity.score(docs, model), held_out, size("passages").alias("n_passages")
    )


def read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", col(column).alias("label")
    )


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _select_predictions(
    scored: DataFrame, held_out: Column, *extra_columns: Column
) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_columns,
    )
