"""Binary text classification with a recurrent network over sliding windows of words.

The network (`gru`) takes each word's embedding concatenated with the mean embedding of its
character n-grams, so out-of-vocabulary spellings still carry a signal. Every window is scored, and
a text's log-odds are a bias plus the summed softplus of its top-k window logits. A toxic passage is
therefore not diluted in a long text, and length alone does not raise the score. Only text-level
labels are required.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slipbook.llm import gru
from slipbook.llm.word_features import Lists, Windows, split_words

LEARNED_WIDTH = 3
HIDDEN_WIDTH = 8
MAX_VOCABULARY = 1 << 15
STRONGEST_WINDOWS = 16

_MIN_TEXTS_PER_FEATURE = 2
_STANDARD_ERRORS = 1
_WINDOW_BATCH_SIZE = 512
_TEXTS_PER_STEP, _WINDOWS_PER_STEP = 32, 128
_LONG_TEXT_WORDS = 2048
_RATE, _EMBEDDING_RATE = 0.02, 0.05
_INITIAL_BIAS = -3.0


@dataclass(frozen=True)
class Embedding:
    """An embedding table with one row per feature hash and a final out-of-vocabulary row.

    Each row holds a `learned` vector and `leaning`, a target encoding of the feature's association
    with label 1 that reduces the number of labels needed. Training uses the leave-one-out encoding
    (`leaning_without`, indexed by the text's label) to limit target leakage.
    """

    vocabulary: np.ndarray
    learned: np.ndarray
    leaning: np.ndarray
    leaning_without: np.ndarray

    def rows(self, features: Lists) -> Lists:
        """Map feature hashes to embedding row indices."""
        indices = pc.index_in(pa.array(features.values), pa.array(self.vocabulary))
        return Lists(
            indices.fill_null(len(self.vocabulary)).to_numpy(), features.offsets
        )

    def means(self, rows: Lists, labels: np.ndarray | None = None) -> np.ndarray:
        """Mean-pool each list of rows. In training, pass the `labels` of their source texts."""
        if labels is None:
            target_encoding = self.leaning[rows.values]
        else:
            target_encoding = self.leaning_without[
                np.repeat(labels, rows.lengths), rows.values
            ]
        vectors = np.column_stack(
            [target_encoding, self.learned.take(rows.values, axis=0)]
        )
        sums = np.add.reduceat(vectors, rows.offsets[:-1])
        return sums / rows.lengths[:, None].astype(np.float32)

    def descend(self, rows: Lists, d_means: np.ndarray) -> None:
        """Apply a plain SGD step, so that rare features change too little to memorise a text."""
        gradients = np.repeat(
            d_means[:, 1:] / rows.lengths[:, None], rows.lengths, axis=0
        )
        for column, gradient in zip(self.learned.T, gradients.T):
            column -= np.bincount(rows.values, gradient, len(column))


@dataclass(frozen=True)
class WindowClassifier:
    """A trained classifier. `MAX_VOCABULARY` limits its size to about 2 MB."""

    embeddings: dict[str, Embedding]
    weights: gru.Weights

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 per non-null text; wordless texts get sigmoid(bias)."""
        words, features = split_words(texts)
        rows = {
            kind: table.rows(features[kind]) for kind, table in self.embeddings.items()
        }
        return gru.sigmoid(self.read(words, self.word_vectors(rows))[0])

    def word_vectors(
        self, rows: dict[str, Lists], labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Concatenate each word's pooled embeddings into the network's input vector."""
        return np.hstack(
            [table.means(rows[kind], labels) for kind, table in self.embeddings.items()]
        )

    def read(self, texts: Lists, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text log-odds and per-window logits, masked to -inf outside a text's top k."""
        windows = Windows(texts)
        logits = np.empty(len(windows.text))
        for batch in windows.blocks(_WINDOW_BATCH_SIZE):
            words, is_word = windows.words(batch)
            logits[batch] = gru.forward(
                self.weights, vectors.take(words, axis=0), is_word
            ).logits
        rank = np.arange(len(logits)) - np.searchsorted(windows.text, windows.text)
        logits[np.lexsort((-logits, windows.text))[rank >= STRONGEST_WINDOWS]] = -np.inf
        pooled_scores = np.bincount(
            windows.text, np.logaddexp(0, logits), len(texts.lengths)
        )
        return pooled_scores + self.weights["text_bias"].astype(float), logits


def train_classifier(
    texts: pa.Array, labels: np.ndarray, *, prior: float, steps: int, seed: int
) -> WindowClassifier:
    """Train on `texts` with binary `labels`, where `prior` is the corpus-wide rate of label 1.

    Batches are class-balanced, and the bias is corrected for `prior` after training. If either
    class has no text containing a word, training is skipped and every text scores `prior`.
    """
    rng = np.random.default_rng(seed)
    words, features = split_words(texts)
    embeddings = {
        kind: _init_embedding(words, hashes, labels)
        for kind, hashes in features.items()
    }
    weights = gru.init_weights(len(features) * (1 + LEARNED_WIDTH), HIDDEN_WIDTH, rng)
    model = WindowClassifier(
        embeddings, weights | {"text_bias": np.zeros(1, np.float32)}
    )
    class_indices = [
        np.flatnonzero((labels == label) & (words.lengths > 0)) for label in (0, 1)
    ]
    if all(map(len, class_indices)):
        model.weights["text_bias"][:] = model.weights["output_bias"][:] = _INITIAL_BIAS
        rows = {kind: table.rows(features[kind]) for kind, table in embeddings.items()}
        optimiser = gru.Adam(model.weights)
        for batch, sample_weights, lr_scale in _generate_training_batches(
            words.lengths, class_indices, steps, rng
        ):
            _train_step(
                model,
                optimiser,
                words.take(batch),
                labels[batch],
                sample_weights,
                rows,
                lr_scale,
                rng,
            )
    else:
        model.weights["output_bias"][:] = -np.inf
    model.weights["text_bias"] += math.log(prior / (1 - prior))
    return model


def _generate_training_batches(
    lengths: np.ndarray,
    class_indices: list[np.ndarray],
    steps: int,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Yield text indices, sample weights and a learning rate scale that decays from 1 to 0.

    Very long texts are downsampled and oversized batches count as multiple steps, which bounds
    training time regardless of text length.
    """
    odds = 1 / np.maximum(lengths, _LONG_TEXT_WORDS)
    steps_left = float(steps)
    while steps_left > 0:
        samples = [
            rng.choice(
                indices, _TEXTS_PER_STEP // 2, p=odds[indices] / odds[indices].sum()
            )
            for indices in class_indices
        ]
        batch, counts = np.unique(samples, return_counts=True)
        yield batch, counts / _TEXTS_PER_STEP, steps_left / steps
        steps_left -= max(
            1, lengths[batch].sum() / (_TEXTS_PER_STEP * _LONG_TEXT_WORDS)
        )


def _train_step(
    model: WindowClassifier,
    optimiser: gru.Adam,
    texts: Lists,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    rows: dict[str, Lists],
    lr_scale: float,
    rng: np.random.Generator,
) -> None:
    """Take one step on the log loss, importance-sampling windows for an unbiased gradient."""
    word_label_keys = 2 * texts.values + np.repeat(labels, texts.lengths)
    unique_keys, inverse = np.unique(word_label_keys, return_inverse=True)
    texts = Lists(inverse, texts.offsets)
    rows = {kind: indices.take(unique_keys // 2) for kind, indices in rows.items()}
    vectors = model.word_vectors(rows, unique_keys % 2)
    windows = Windows(texts)
    log_odds, logits = model.read(texts, vectors)
    d_log_odds = (gru.sigmoid(log_odds) - labels) * sample_weights
    d_logits = d_log_odds[windows.text] * gru.sigmoid(logits)
    l1_norm = np.abs(d_logits).sum()
    if not l1_norm:
        return

    sampled = rng.choice(len(logits), _WINDOWS_PER_STEP, p=np.abs(d_logits) / l1_norm)
    d_sampled = (np.sign(d_logits[sampled]) * l1_norm / len(sampled)).astype(np.float32)
    words, is_word = windows.words(sampled)
    activations = gru.forward(model.weights, vectors[words], is_word)
    gradients, d_words = gru.backward(model.weights, activations, d_sampled)
    optimiser.step(
        gradients | {"text_bias": d_log_odds.sum(keepdims=True)}, lr_scale * _RATE
    )
    d_vectors = np.zeros_like(vectors)
    np.add.at(d_vectors, words[is_word], d_words[is_word])
    for (kind, table), d_means in zip(
        model.embeddings.items(), np.hsplit(d_vectors, len(rows))
    ):
        table.descend(rows[kind], lr_scale * _EMBEDDING_RATE * d_means)


def _init_embedding(texts: Lists, features: Lists, labels: np.ndarray) -> Embedding:
    """Build an embedding table, selecting features by association with label 1, then frequency."""
    hashes, inverse = np.unique(features.values, return_inverse=True)
    feature_ids = Lists(inverse, features.offsets)
    doc_freqs = np.zeros((2, len(hashes)), np.int32)
    for words, label in zip(np.split(texts.values, texts.offsets[1:-1]), labels):
        doc_freqs[label, feature_ids.take(words).values] += 1

    n_texts = np.bincount(labels, minlength=2)
    frequent = np.flatnonzero(doc_freqs.sum(axis=0) >= _MIN_TEXTS_PER_FEATURE)
    ranking = np.lexsort(
        (
            doc_freqs[:, frequent].sum(axis=0),
            _log_ratio_lower_bound(doc_freqs[:, frequent], n_texts),
        )
    )
    selected = frequent[ranking[-MAX_VOCABULARY:]]
    doc_freqs = np.column_stack([doc_freqs[:, selected], n_texts])
    leave_one_out = [
        np.maximum(doc_freqs - one_hot[:, None], 0) for one_hot in np.eye(2, dtype=int)
    ]
    return Embedding(
        hashes[selected],
        np.zeros((len(selected) + 1, LEARNED_WIDTH), np.float32),
        _log_ratio_lower_bound(doc_freqs, n_texts),
        np.stack([_log_ratio_lower_bound(freqs, n_texts) for freqs in leave_one_out]),
    )


def _log_ratio_lower_bound(doc_freqs: np.ndarray, n_texts: np.ndarray) -> np.ndarray:
    """Return a lower confidence bound on each feature's log frequency ratio, label 1 to label 0."""
    class_priors = (n_texts[:, None] + 1) / (n_texts.sum() + 2)
    negative, positive = (doc_freqs + class_priors) / class_priors
    std_error = np.sqrt((1 / (doc_freqs + 1)).sum(axis=0))
    return np.maximum(
        np.log(positive / negative) - _STANDARD_ERRORS * std_error, 0
    ).astype(np.float32)
