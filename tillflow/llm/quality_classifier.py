"""Learns from document labels which passages make a text good or bad, and scores texts by those.

A text is a bag of passages. Each is encoded from its characters, word lengths and repetitions; gated attention weighs
the encodings, and their weighted sum is scored. So a stretch of junk is not averaged away by the prose around it.
Scoring is one pass over the texts with no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tillflow.llm.arrays import (
    lengths_to_offsets,
    split_batches,
    from_binary,
    offsets_to_row_indices,
    concat_ranges,
    to_binary,
    to_list_array,
)
from tillflow.llm.attention import ForwardPass, Weights, fit
from tillflow.llm.corpus import (
    filter_by_ids,
    join_labels,
    map_text_batches,
    select_texts,
)
from tillflow.llm.words import (
    flag_repeated_ngrams,
    repeated_lines,
    flag_duplicate_words,
    split_words,
)
from tillflow.session import scratch_tables

PASSAGE_WORDS = 64
# The bounds of the sample that the weights are fitted on.
TRAINING_DOCUMENTS = 20_000
TRAINING_PASSAGES = 250_000

# Bytes are counted by these kinds, and all others as one more.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    *string.punctuation,
)
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                kind
                for kind, members in enumerate(_BYTE_CLASSES, 1)
                if chr(byte) in members
            ),
            0,
        )
        for byte in range(256)
    ]
)
_WORD_LENGTH_BINS = 16
NUM_FEATURES = len(_BYTE_CLASSES) + 1 + _WORD_LENGTH_BINS + 6


def train(
    docs: DataFrame,
    labels: DataFrame,
    documents: int = TRAINING_DOCUMENTS,
    passages: int = TRAINING_PASSAGES,
) -> Weights:
    """Fit to ``labels`` (``doc_id, label``; 1 is good) on a sample of whole texts, drawn by a hash of their ids.

    The sample has at most so many ``documents`` and ``passages``. A text that would be over half of those is not drawn,
    as it could leave no room for any other. Without any labelled text, all texts score 0.5.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            features, bounds = extract_passage_features(chunk["text"])
            described = {
                "passages": np.diff(bounds),
                "features": to_binary(features.ravel(), bounds * NUM_FEATURES),
            }
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "label": chunk["label"], **described}
            )

    with scratch_tables(docs.sparkSession) as keep:
        drawn = join_labels(docs, labels, most=documents)
        bags = keep(
            map_text_batches(
                drawn,
                describe,
                "doc_id long, label int, passages long, features binary",
            )
        )
        so_far = F.sum("passages").over(Window.orderBy(xxhash64("doc_id"), "doc_id"))
        eligible = bags.filter(2 * col("passages") <= passages)
        fitting = eligible.select("doc_id", so_far.alias("so_far")).filter(
            col("so_far") <= passages
        )
        sample = filter_by_ids(bags, keep(fitting)).toArrow().sort_by("doc_id")
    features, bounds = from_binary(sample["features"], np.float32)
    return fit(
        features.reshape(-1, NUM_FEATURES),
        bounds // NUM_FEATURES,
        sample["label"].to_numpy(),
    )


def score(docs: DataFrame, weights: Weights) -> DataFrame:
    """``doc_id, score, attention`` for each row: the chance of label 1, and the weight of each passage in it.

    Every passage of a text counts, however many there are. A null, empty or blank text is one passage without words.
    """

    def score_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            judged = ForwardPass(weights, *extract_passage_features(chunk["text"]))
            attention = to_list_array(
                judged.attention.astype(np.float32), judged.bounds
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "score": judged.scores,
                    "attention": attention,
                }
            )

    return map_text_batches(
        select_texts(docs),
        score_chunks,
        "doc_id long, score double, attention array<float>",
    )


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each passage, and the bounds of each text's passages, which are of equal length."""
    words = split_words(texts)
    counts = words.counts()
    passages = np.maximum(-(-counts // PASSAGE_WORDS), 1)
    bounds = lengths_to_offsets(passages)
    passage_of = (
        bounds[words.texts]
        + concat_ranges(0, counts) * passages[words.texts] // counts[words.texts]
    )
    sizes = np.bincount(passage_of, minlength=bounds[-1])

    data, _ = from_binary(texts)
    first_bytes = np.append(words.starts, len(data))[lengths_to_offsets(sizes)]
    first_bytes[bounds[:-1]] = words.text_starts
    in_repeated_line = np.zeros(len(words.ids), bool)
    in_repeated_line[concat_ranges(*repeated_lines(texts, words))] = True
    repetitions = (
        in_repeated_line,
        flag_repeated_ngrams(words, 3),
        flag_duplicate_words(passage_of, words),
        (np.diff(words.ids, prepend=-1) == 0) & (np.diff(words.texts, prepend=-1) == 0),
    )

    def shares(passage: np.ndarray, kind: np.ndarray, kinds: int) -> np.ndarray:
        found = np.bincount(
            passage * kinds + kind, minlength=len(sizes) * kinds
        ).reshape(-1, kinds)
        # The root lets rare signs stand out beside the letters.
        return np.sqrt(found / np.maximum(found.sum(axis=1, keepdims=True), 1))

    columns = [
        shares(
            offsets_to_row_indices(first_bytes),
            _BYTE_TO_CLASS[data],
            len(_BYTE_CLASSES) + 1,
        ),
        shares(
            passage_of,
            np.minimum(words.ends - words.starts, _WORD_LENGTH_BINS) - 1,
            _WORD_LENGTH_BINS,
        ),
        *(
            np.bincount(passage_of, marks, len(sizes)) / np.maximum(sizes, 1)
            for marks in repetitions
        ),
        sizes / PASSAGE_WORDS,
        1 / np.repeat(passages, passages),
    ]
    return np.column_stack(columns).astype(np.float32), bounds
