"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` is the
input table directory. Every stage is persisted, so executor loss or an interrupted run recomputes at most one stage.
Null text is treated as empty, empty input produces empty output, and extra columns are preserved until packing.
The first stage ensures that each document has exactly one row and a unique ID (see ``with_unique_ids``).
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tillflow.llm import packing, toxicity
from tillflow.llm.corpus import with_unique_ids, exclude_by_ids
from tillflow.llm.exact_dedup import drop_duplicates
from tillflow.llm.near_dedup import drop_near_duplicates
from tillflow.llm.queries import (
    DECISION_THRESHOLD,
    END_OF_DOCUMENT_ID,
    read_labels,
    read_table,
    load_word_vocabulary,
)
from tillflow.llm.substring_dedup import drop_repeats
from tillflow.session import build_session, materialize, new_work_path
from tillflow.streaming.files import HadoopFileSystem


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents in ``sf_dir`` and drop the documents it flags as toxic."""
    model = toxicity.train(
        read_table(spark, sf_dir), read_labels(spark, sf_dir, "toxic")
    )
    docs = with_unique_ids(docs)
    toxic_docs = toxicity.score(docs, model).filter(col("score") >= DECISION_THRESHOLD)
    return exclude_by_ids(docs, materialize(toxic_docs.select("doc_id")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the first document in each group."""
    return drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (five-word shingles, similarity threshold 0.8)."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 50-byte substring that occurs in an earlier document and recompute ``n_chars``."""
    return drop_repeats(docs).withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and its position in a 2048-token sequence."""
    return packing.pack_documents(
        docs,
        load_word_vocabulary(),
        END_OF_DOCUMENT_ID,
        payload=["crc32(ids) AS ids_crc32", "ids"],
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``sf_dir``. Use ``packing.assemble_sequences`` to convert the result to padded arrays."""
    return run_pipeline(spark, str(sf_dir), new_work_path(spark, "corpus"))


def run_pipeline(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Write each stage to ``<output_dir>/<name>`` and return the final result. Reruns skip completed stages.

    A stage's directory appears only once it is fully written. An output directory is tied to its original input:
    a different ``sf_dir`` raises ``ValueError``, and modified input tables require a new output directory.
    """
    fs = HadoopFileSystem(spark, output_dir)
    docs = read_table(spark, sf_dir)
    staging_dir = f"{output_dir}/_staging/{uuid.uuid4().hex}"
    fs.write_text(f"{staging_dir}/_input", sf_dir)
    fs.move(f"{staging_dir}/_input", f"{output_dir}/_input")
    if (original_input_dir := fs.read_text(f"{output_dir}/_input")) != sf_dir:
        raise ValueError(
            f"{output_dir} was begun with {original_input_dir}, not with {sf_dir}"
        )
    for name, stage in STAGES:
        if not fs.exists(f"{output_dir}/{name}"):
            stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
            fs.move(f"{staging_dir}/{name}", f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Cleans, deduplicates and packs a corpus; resumes a stopped run."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder that gets one table per stage")
    args = parser.parse_args(argv)
    spark = build_session("tillflow corpus")
    run_pipeline(spark, args.tables, args.output)
    for name, _ in STAGES:
        print(f"{name}: {spark.read.parquet(f'{args.output}/{name}').count()} rows")


if __name__ == "__main__":
    main()
