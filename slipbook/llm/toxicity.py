"""Document toxicity scoring with a recurrent network trained on labelled documents.

Training runs on the driver, using a bounded sample. Scoring runs on the executors, covers every
window of every text, and requires no shuffle.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slipbook.llm.batches import split_batches_by_size
from slipbook.llm.corpus import text_or_empty
from slipbook.llm.window_classifier import WindowClassifier, train_classifier
from slipbook.operators.joins import join_lookup
from slipbook.scratch import materialize
from slipbook.tasks import Batches, map_batches

TOXICITY_THRESHOLD = 0.5

_BATCH_BYTES = 4 << 20


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_texts_per_label: int = 5000,
    max_bytes_per_label: int = 8 << 20,
    steps: int = 250,
    seed: int = 0,
) -> WindowClassifier:
    """Train a classifier on the `docs` labelled 0 or 1 in `labels` (doc_id, toxic).

    Texts are deduplicated and sampled whole in hash order, up to the per-label count and byte
    limits, so the sample is independent of partitioning. Null ids and labels are ignored.
    Conflicting labels for an id or a text are resolved by majority vote, with ties counted as
    toxic. If either class has no examples, the model always predicts the smoothed toxic rate.
    """
    texts = docs.select("doc_id", _valid_utf8_text()).withColumn(
        "text_hash", F.xxhash64("text")
    )
    text_sizes = texts.select(
        "doc_id", "text_hash", F.octet_length("text").alias("size")
    )
    int_labels = labels.select("doc_id", F.col("toxic").cast("int").alias("label"))
    doc_labels = _aggregate_majority_label(
        int_labels.where(F.col("label").isin(0, 1)), "doc_id"
    )
    labelled = materialize(
        _aggregate_majority_label(
            join_lookup(text_sizes, doc_labels, "doc_id"), "text_hash", "size"
        )
    )
    n_toxic, n_texts = labelled.agg(
        F.count_if(F.col("label") == 1), F.count("*")
    ).first()

    sampled_hashes = _sample_per_label(
        labelled, max_texts_per_label, max_bytes_per_label
    )
    sample = (
        texts.drop("doc_id").join(F.broadcast(sampled_hashes), "text_hash").distinct()
    )
    examples = sample.toArrow().sort_by("text_hash")
    return train_classifier(
        examples["text"].combine_chunks(),
        examples["label"].to_numpy(),
        prior=(n_toxic + 0.5) / (n_texts + 2),
        steps=steps,
        seed=seed,
    )


def score_toxicity(docs: DataFrame, model: WindowClassifier) -> DataFrame:
    """Return each document's `doc_id`, `score` in [0, 1] and `predicted` (1 if `score` >= 0.5).

    The score depends only on the text, which is never truncated. Null, empty and wordless texts
    get the model's minimum score. Duplicate rows are preserved.
    """

    def score_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
            scores = model.probabilities(batch["text"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    texts = docs.select(F.col("doc_id").cast("long"), _valid_utf8_text())
    scores = map_batches(texts, score_batches, "doc_id long, score double")
    return scores.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(text_or_empty()).alias("text")


def _aggregate_majority_label(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg((F.avg("label") >= 0.5).cast("int").alias("label"))


def _sample_per_label(labelled: DataFrame, max_texts: int, max_bytes: int) -> DataFrame:
    """Sample (text_hash, label) rows, up to `max_texts` texts and `max_bytes` bytes per label."""
    eligible = labelled.where(F.col("size") <= max_bytes)
    non_toxic, toxic = (
        eligible.where(F.col("label") == label).orderBy("text_hash").limit(max_texts)
        for label in (0, 1)
    )
    cumulative_bytes = F.sum("size").over(
        Window.partitionBy("label").orderBy("text_hash")
    )
    candidates = non_toxic.union(toxic).withColumn("so_far", cumulative_bytes)
    return candidates.where(F.col("so_far") <= max_bytes).select("text_hash", "label")
