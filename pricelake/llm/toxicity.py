"""A fastText-style bag-of-subwords toxicity classifier (Joulin et al., 2017; Bojanowski et al., 2017).

Each text is represented by the mean embedding of the character n-grams of its distinct words and
classified by a linear softmax layer. The embeddings and the softmax layer are trained jointly. An
unseen misspelling shares most of its n-grams with the original word, so it gets a similar vector.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, xxhash64

from pricelake.llm.batches import (
    RaggedArray,
    slices,
    split_words,
    sanitize_utf8,
    with_arrow_columns,
)
from pricelake.operators.ordering import top_n_per_key
from pricelake.runtime import checkpoint

NGRAM_LENGTHS = (3, 4, 5)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_EPSILON = 1e-200


class TrainingConfig(NamedTuple):
    """Sampling settings and hyperparameters for training.

    At most `rows_per_class` full texts per label, sampled by id hash, are collected to the driver.
    Each n-gram's learning rate is the absolute log-count ratio between the two classes (Wang and
    Manning, 2012), with `smoothing` added to the counts, raised to the power `focus`. This keeps
    the model from overfitting to rare words in individual texts.
    """

    rows_per_class: int = 4000
    buckets: int = 1 << 19
    dimensions: int = 8
    epochs: int = 25
    learning_rate: float = 0.7
    smoothing: float = 10.0
    focus: float = 3.0
    seed: int = 0


class ToxicityModel(NamedTuple):
    """Model parameters: one embedding per n-gram hash bucket, plus per-class weights and biases."""

    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add `score`, the probability that the text is toxic, and `predicted`, 1 if score >= 0.5.

        The score depends only on the text, so duplicate rows get the same score. Null texts and
        texts with no words are scored from the biases alone. The model has a fixed size, and
        scoring requires no shuffle.
        """
        # The softmax layer is linear, so it can be applied before mean pooling instead of after it.
        margins = self.embeddings @ (self.weights[:, 1] - self.weights[:, 0]).astype(
            np.float32
        )
        margins_bc = docs.sparkSession.sparkContext.broadcast(margins)
        bias = float(self.biases[1] - self.biases[0])

        def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
            features = _SparseNgramMatrix(
                *_split_normalized_words(texts), buckets=len(margins_bc.value)
            )
            return {
                "score": _positive_class_probability(
                    features.means(margins_bc.value) + bias
                )
            }

        scored_df = with_arrow_columns(
            docs, sanitize_utf8(text_col), score_batch, {"score": "DOUBLE"}
        )
        return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the `text` of the documents whose `doc_id` has a `toxic` label of 0 or 1.

    Other labels and null ids are ignored. Rows are deduplicated by id, keeping the maximum label
    and the lexicographically greatest text. The sample is reweighted to the original class
    proportions. With no labels every score is 0.5, and with labels from only one class all scores
    are biased towards that class.
    """
    labeled_df = checkpoint(
        labels.select("doc_id", col("toxic").cast("int"))
        .where(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    counts_by_label = dict(labeled_df.groupBy("toxic").count().collect())
    sample_order = [xxhash64("doc_id", lit(config.seed)), "doc_id"]
    sampled_labels_df = _limit_per_class(
        labeled_df, sample_order, config.rows_per_class
    )
    texts_df = docs.select("doc_id", sanitize_utf8("text").alias("text"))
    sample_df = top_n_per_key(
        texts_df.join(broadcast(sampled_labels_df), "doc_id"),
        ["doc_id"],
        [desc("text")],
        1,
    )
    sample_table = (
        sample_df.select("doc_id", "text", "toxic").orderBy("doc_id").toArrow()
    )
    class_sizes = np.array([counts_by_label.get(label, 0) for label in (0, 1)])
    return fit(
        sample_table["text"], sample_table["toxic"].to_numpy(), class_sizes, config
    )


def fit(
    texts: pa.ChunkedArray,
    labels: np.ndarray,
    class_sizes: np.ndarray,
    config: TrainingConfig,
) -> ToxicityModel:
    """Minimise cross-entropy on a sample, with one full-batch update of all parameters per epoch."""
    embeddings = np.zeros((config.buckets, config.dimensions), np.float32)
    weights = np.random.default_rng(config.seed).standard_normal((config.dimensions, 2))
    biases = np.log(class_sizes + 1.0)
    if len(set(labels)) < 2:
        return ToxicityModel(embeddings, weights, biases)

    features = _SparseNgramMatrix(*_split_sample_words(texts), buckets=config.buckets)
    sample_weights = (class_sizes / class_sizes.sum() / np.bincount(labels))[labels]
    ngram_rates = _ngram_learning_rates(features, labels, config)
    update = np.zeros(config.buckets)
    margin_delta = np.zeros(len(labels))
    margins = np.zeros(len(labels))
    for _ in range(config.epochs):
        probabilities = _positive_class_probability(margins + biases[1] - biases[0])
        errors = sample_weights * (probabilities - labels)
        descent = (
            -ngram_rates
            * features.spread(errors)
            / (features.spread(abs(errors)) + _EPSILON)
        )

        # Solve for the step sizes of the gradient, the momentum, and the softmax scale and bias.
        directions = np.column_stack(
            [features.means(descent), margin_delta, margins, np.ones(len(labels))]
        )
        step_sizes = config.learning_rate * _newton_step(
            directions, probabilities, labels, sample_weights
        )
        step_size, momentum, scale_delta, bias_delta = step_sizes
        update = step_size * descent + momentum * update
        margin_delta = directions[:, :2] @ step_sizes[:2]
        margins = (1 + scale_delta) * margins + margin_delta

        # With two classes, every gradient is parallel to the difference between their weights.
        weights *= 1 + scale_delta
        biases += [-bias_delta / 2, bias_delta / 2]
        weight_diff = weights[:, 1] - weights[:, 0]
        updated_rows = np.flatnonzero(update)
        embeddings[updated_rows] += np.outer(
            update[updated_rows], weight_diff / (weight_diff @ weight_diff)
        )
    return ToxicityModel(embeddings, weights, biases)


class _SparseNgramMatrix:
    """A sparse text-by-bucket matrix, factored into text-to-word and word-to-bucket mappings."""

    def __init__(self, words: pa.Array, word_ids: RaggedArray, buckets: int) -> None:
        self._texts = word_ids
        self._ngrams = _ngram_buckets(words, buckets)
        self._buckets = buckets
        self._sizes = np.maximum(_row_sums(word_ids, self._ngrams.lengths), 1)

    def means(self, bucket_values: np.ndarray) -> np.ndarray:
        """Return the mean of `bucket_values` over each text's n-grams."""
        return (
            _row_sums(self._texts, _row_sums(self._ngrams, bucket_values)) / self._sizes
        )

    def spread(self, text_values: np.ndarray) -> np.ndarray:
        """Apply the transpose of `means` to backpropagate gradients from texts to buckets."""
        return self.counts(text_values / self._sizes)

    def counts(self, text_weights: np.ndarray) -> np.ndarray:
        """Count the occurrences of each bucket, weighted by `text_weights`."""
        entry_weights = np.repeat(text_weights, self._texts.lengths)
        word_weights = np.bincount(
            self._texts.values, entry_weights, len(self._ngrams.lengths)
        )
        entry_weights = np.repeat(word_weights, self._ngrams.lengths)
        return np.bincount(self._ngrams.values, entry_weights, self._buckets)


def _ngram_learning_rates(
    features: _SparseNgramMatrix, labels: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    toxic_counts = features.counts(labels)
    clean_counts = features.counts(1 - labels)
    expected_counts = clean_counts * toxic_counts.sum() / max(clean_counts.sum(), 1)
    ratio = (toxic_counts + config.smoothing) / (expected_counts + config.smoothing)
    return abs(np.log(ratio)) ** config.focus


def _newton_step(
    directions: np.ndarray,
    probabilities: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
) -> np.ndarray:
    """Return the Newton step size for each column of `directions` to add to the margins.

    The curvature of badly misclassified texts is inflated to prevent overshooting.
    """
    scales = np.maximum(abs(directions).max(axis=0), _EPSILON)
    directions = directions / scales
    curvature = sample_weights * np.maximum(
        probabilities * (1 - probabilities), abs(probabilities - labels) / 2
    )
    hessian = directions.T @ (directions * curvature[:, None]) + 1e-9 * np.eye(
        len(scales)
    )
    return (
        np.linalg.solve(
            hessian, directions.T @ (sample_weights * (labels - probabilities))
        )
        / scales
    )


def _limit_per_class(labeled_df: DataFrame, order_by: list, limit: int) -> DataFrame:
    clean_df, toxic_df = (labeled_df.where(col("toxic") == label) for label in (0, 1))
    return (
        clean_df.orderBy(*order_by)
        .limit(limit)
        .union(toxic_df.orderBy(*order_by).limit(limit))
    )


def _split_normalized_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Return the lowercased, punctuation-trimmed vocabulary and each text's distinct word ids."""
    raw_words, raw_word_ids = split_words(texts)
    words = pc.utf8_trim(
        pc.utf8_lower(raw_words), string.punctuation
    ).dictionary_encode()
    packed_pairs = np.sort(
        raw_word_ids.owners.astype(np.int64) << 32
        | words.indices.to_numpy()[raw_word_ids.values]
    )
    packed_pairs = packed_pairs[np.diff(packed_pairs, prepend=-1) > 0]
    lengths = np.bincount(packed_pairs >> 32, minlength=len(texts))
    return words.dictionary, RaggedArray.of_lengths(packed_pairs & 0xFFFFFFFF, lengths)


def _split_sample_words(texts: pa.ChunkedArray) -> tuple[pa.Array, RaggedArray]:
    """Apply `_split_normalized_words` to a sample slice by slice and merge the vocabularies."""
    vocabulary: dict[str, int] = {}
    values, lengths = [], []
    for chunk in texts.chunks:
        for batch_slice in slices(chunk):
            words, word_ids = _split_normalized_words(chunk[batch_slice])
            global_ids = [
                vocabulary.setdefault(word, len(vocabulary))
                for word in words.to_pylist()
            ]
            values.append(np.array(global_ids, np.int64)[word_ids.values])
            lengths.append(word_ids.lengths)
    word_ids = RaggedArray.of_lengths(np.concatenate(values), np.concatenate(lengths))
    return pa.array(list(vocabulary), pa.string()), word_ids


def _ngram_buckets(words: pa.Array, buckets: int) -> RaggedArray:
    """Return the hash bucket of every character n-gram of each word, space-padded on both sides."""
    padded = "".join(f" {word} " for word in words.to_numpy(zero_copy_only=False))
    max_length = max(NGRAM_LENGTHS)
    code_points = np.frombuffer((padded + " " * max_length).encode("utf-32-le"), "<u4")
    spans = RaggedArray.of_lengths(code_points, pc.utf8_length(words).to_numpy() + 2)
    remaining_chars = np.repeat(spans.bounds[1:], spans.lengths) - np.arange(
        len(padded)
    )

    hashes = np.zeros(len(padded), np.uint64)
    buckets_by_length = []
    for length in range(1, max_length + 1):
        hashes = (hashes + code_points[length - 1 :][: len(padded)]) * _HASH_MULTIPLIER
        if length in NGRAM_LENGTHS:
            buckets_by_length.append(
                (hashes >> np.uint64(32)).astype(np.uint32) % np.uint32(buckets)
            )
    counts = sum(np.maximum(spans.lengths - length + 1, 0) for length in NGRAM_LENGTHS)
    valid_buckets = np.stack(buckets_by_length, axis=1)[
        remaining_chars[:, None] >= NGRAM_LENGTHS
    ]
    return RaggedArray.of_lengths(valid_buckets.astype(np.int64), counts)


def _row_sums(indices: RaggedArray, values: np.ndarray) -> np.ndarray:
    """Sum the `values` referenced by each row of `indices`."""
    sums = np.zeros(len(indices.bounds) - 1)
    non_empty = indices.lengths > 0
    sums[non_empty] = np.add.reduceat(
        values[indices.values], indices.bounds[:-1][non_empty]
    )
    return sums


def _positive_class_probability(margins: np.ndarray) -> np.ndarray:
    """Compute the two-class softmax (sigmoid) from the difference between the logits."""
    return np.exp(-np.logaddexp(0, -margins))
