"""A text classifier that scores overlapping windows with a GRU and max-pools the scores.

Each word is represented by its embedding concatenated with the sum of its character n-gram
embeddings, so the model generalizes to unseen inflections and misspellings. Labels apply to whole
texts, so training is multiple-instance learning: a text's loss is that of its top-scoring window.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from uptally.llm.gru import (
    PADDING,
    AdamOptimizer,
    ForwardPass,
    Weights,
    init_weights,
    sigmoid,
)
from uptally.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    get_segment_ids,
    get_segment_positions,
    splitmix64_mix,
)

NGRAM_BYTES = (5, 8)
WINDOWS_PER_PASS = 1024
# Log-count ratios up to this threshold are treated as noise.
EVIDENCE_BY_CHANCE = 1.0
# Gradients below this barely update an embedding, to avoid overfitting to a window's irrelevant words.
EMBEDDING_FLOOR = 0.1


@dataclass(frozen=True)
class ModelConfig:
    """Model dimensions. `window` and `stride` are in words; `slots` is rows per embedding table."""

    window: int = 32
    stride: int = 24
    slots: int = 1 << 18
    embedding: int = 8
    hidden: int = 12


@dataclass(frozen=True)
class TrainingSchedule:
    """Training settings. Each step uses `batch` texts per class; the learning `rate` decays to 0."""

    steps: int = 200
    batch: int = 12
    rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class _EncodedTexts:
    """Dictionary-encoded texts, with the hash slots of each distinct word and its n-grams."""

    codes: np.ndarray
    lengths: np.ndarray
    word_slots: np.ndarray
    gram_slots: np.ndarray
    gram_counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, num_slots: int) -> _EncodedTexts:
        words = TokenizedTexts.split(texts)
        normalized = pc.ascii_trim(
            pc.utf8_lower(words.spellings), string.punctuation
        ).dictionary_encode()
        padded = pc.binary_join_element_wise(
            "<", normalized.dictionary.cast(pa.string()), ">", ""
        )
        padded = pc.ascii_rpad(padded, min(NGRAM_BYTES))
        byte_lengths = pc.binary_length(padded).to_numpy()
        counts = byte_lengths - min(NGRAM_BYTES) + 1
        buffer = padded.buffers()[2].to_pybytes() + bytes(8)
        sliding_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=1)
        starts = np.repeat(
            lengths_to_offsets(byte_lengths)[:-1], counts
        ) + get_segment_positions(counts)
        remaining_bytes = np.repeat(byte_lengths.cumsum(), counts) - starts
        unused_bits = 64 - 8 * np.minimum(remaining_bytes[:, None], NGRAM_BYTES).astype(
            np.uint8
        )
        ngram_hashes = splitmix64_mix(
            (sliding_view[starts, None] << unused_bits).ravel()
        )
        counts = counts * len(NGRAM_BYTES)
        word_hashes = splitmix64_mix(
            np.add.reduceat(ngram_hashes, lengths_to_offsets(counts)[:-1])
        )
        word_slots, gram_slots = (
            (hashes % num_slots).astype(np.int32)
            for hashes in (word_hashes, ngram_hashes)
        )
        codes = normalized.indices.to_numpy()[words.codes]
        return cls(codes, np.diff(words.offsets), word_slots, gram_slots, counts)

    def only_words(self, codes: np.ndarray, lengths: np.ndarray) -> _EncodedTexts:
        """Build new texts from `codes` and `lengths`, pruning unused words from the vocabulary."""
        unique_codes, codes = np.unique(codes, return_inverse=True)
        counts = self.gram_counts[unique_codes]
        ngram_indices = np.repeat(
            self.gram_starts[unique_codes], counts
        ) + get_segment_positions(counts)
        return _EncodedTexts(
            codes,
            lengths,
            self.word_slots[unique_codes],
            self.gram_slots[ngram_indices],
            counts,
        )

    def only_texts(self, text_ids: np.ndarray) -> _EncodedTexts:
        lengths = self.lengths[text_ids]
        positions = np.repeat(
            self.text_starts[text_ids], lengths
        ) + get_segment_positions(lengths)
        return self.only_words(self.codes[positions], lengths)

    @cached_property
    def gram_starts(self) -> np.ndarray:
        return lengths_to_offsets(self.gram_counts)[:-1]

    @cached_property
    def text_starts(self) -> np.ndarray:
        return lengths_to_offsets(self.lengths)[:-1]


@dataclass
class WindowClassifier:
    """Sliding-window GRU classifier. `embeddings` holds the word and character n-gram tables."""

    shape: ModelConfig
    embeddings: np.ndarray
    weights: Weights

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        config: ModelConfig = ModelConfig(),
        schedule: TrainingSchedule = TrainingSchedule(),
    ) -> WindowClassifier:
        """Train on 0/1 labels. Given one class, the model always predicts it; given none, 0."""
        rng = np.random.default_rng(schedule.seed)
        embeddings = np.zeros((2, config.slots, config.embedding), np.float32)
        model = cls(
            config, embeddings, init_weights(2 * config.embedding, config.hidden, rng)
        )
        encoded = _EncodedTexts.of(texts, config.slots)
        ids_by_class = [
            np.flatnonzero((labels == label) & (encoded.lengths > 0))
            for label in (0, 1)
        ]
        if all(map(len, ids_by_class)):
            model._start_from_counts(encoded, ids_by_class)
            model._train(encoded, ids_by_class, schedule, rng)
        else:
            model.weights["offset"][:] = np.inf if len(ids_by_class[1]) else -np.inf
        return model

    def scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's top window probability (0 if blank) and that window's word offset."""
        encoded = _EncodedTexts.of(texts, self.shape.slots)
        logits, starts = self._worst_windows(encoded)
        return sigmoid(logits), starts

    def _worst_windows(self, encoded: _EncodedTexts) -> tuple[np.ndarray, np.ndarray]:
        lengths, config = encoded.lengths, self.shape
        counts = -(-np.maximum(lengths - config.window, 0) // config.stride) + (
            lengths > 0
        )
        text_ids = get_segment_ids(counts)
        starts = get_segment_positions(counts) * config.stride
        vectors = self._embed(encoded)
        logits = np.empty(len(text_ids))
        for batch_start in range(0, len(text_ids), WINDOWS_PER_PASS):
            batch_slice = slice(batch_start, batch_start + WINDOWS_PER_PASS)
            windows = self._windows(encoded, text_ids[batch_slice], starts[batch_slice])
            word_mask = windows != PADDING
            windows[word_mask], unique_codes = pd.factorize(windows[word_mask])
            logits[batch_slice] = ForwardPass(
                self.weights, vectors[unique_codes], windows
            ).logits
        top_indices = np.lexsort((-logits, text_ids))[
            lengths_to_offsets(counts)[:-1][lengths > 0]
        ]
        top_logits = np.full(len(lengths), -np.inf)
        top_starts = np.zeros(len(lengths), np.int64)
        top_logits[lengths > 0], top_starts[lengths > 0] = (
            logits[top_indices],
            starts[top_indices],
        )
        return top_logits, top_starts

    def _windows(
        self, encoded: _EncodedTexts, text_ids: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        positions = starts + np.arange(self.shape.window)[:, None]
        codes = encoded.codes.take(
            encoded.text_starts[text_ids] + positions, mode="clip"
        )
        return np.where(positions < encoded.lengths[text_ids], codes, PADDING)

    def _embed(self, encoded: _EncodedTexts) -> np.ndarray:
        word_table, ngram_table = self.embeddings
        ngram_sums = np.add.reduceat(
            ngram_table.take(encoded.gram_slots, axis=0), encoded.gram_starts
        )
        return np.hstack([word_table.take(encoded.word_slots, axis=0), ngram_sums])

    def _start_from_counts(
        self, encoded: _EncodedTexts, ids_by_class: list[np.ndarray]
    ) -> None:
        """Initialize the first dimension of each table from each slot's log-count ratio for label 1.

        Otherwise the initial top-scoring windows are random and rarely contain the relevant text.
        """
        doc_freq = np.zeros((2, 2, self.shape.slots))
        for label, text_ids in enumerate(ids_by_class):
            for text_id in text_ids:
                doc = encoded.only_texts(np.array([text_id]))
                doc_freq[label, 0, doc.word_slots] += 1
                doc_freq[label, 1, doc.gram_slots] += 1
        expected = doc_freq[0] * doc_freq[1].sum() / doc_freq[0].sum()
        log_ratios = np.maximum(
            np.log((doc_freq[1] + 1) / (expected + 1)) - EVIDENCE_BY_CHANCE, 0
        )
        self.embeddings[:, :, 0] = log_ratios / 4
        self.weights["input"][:, 2, :: self.shape.embedding, 0] = 1
        self.weights["readout"][:, 0] = 4
        self.weights["offset"][:] = -2

    def _train(
        self,
        encoded: _EncodedTexts,
        ids_by_class: list[np.ndarray],
        schedule: TrainingSchedule,
        rng: np.random.Generator,
    ) -> None:
        weight_optimizers = {
            name: AdamOptimizer(values) for name, values in self.weights.items()
        }
        embedding_optimizers = [
            AdamOptimizer(table, EMBEDDING_FLOOR) for table in self.embeddings
        ]
        labels = np.repeat(np.float32([0, 1]), schedule.batch)
        for lr in np.linspace(
            schedule.rate, 0, schedule.steps, endpoint=False
        ).tolist():
            sampled_ids = [
                rng.choice(text_ids, schedule.batch) for text_ids in ids_by_class
            ]
            batch = encoded.only_texts(np.concatenate(sampled_ids))
            windows = self._windows(
                batch, np.arange(len(labels)), self._worst_windows(batch)[1]
            )
            word_mask = windows != PADDING
            top_windows = batch.only_words(windows[word_mask], word_mask.sum(axis=0))
            windows[word_mask] = top_windows.codes

            # Dropout simulates unseen words, which have no word embedding and only some known n-grams.
            vocab_size = len(top_windows.word_slots)
            scales = np.float32(
                [rng.random(vocab_size) < 0.9, rng.uniform(0.8, 1, vocab_size)]
            )
            dropout_mask = scales.T.repeat(self.shape.embedding, axis=1)
            forward = ForwardPass(
                self.weights,
                self._embed(top_windows) * dropout_mask,
                windows,
                learning=True,
            )
            d_logits = (sigmoid(forward.logits) - labels) / len(labels)
            gradients, d_vectors = forward.gradients(d_logits)
            for name, gradient in gradients.items():
                weight_optimizers[name].step(gradient, lr)
            d_words, d_ngram_sums = np.hsplit(d_vectors * dropout_mask, 2)
            _apply_sparse_gradients(
                embedding_optimizers[0], top_windows.word_slots, d_words, lr
            )
            d_ngrams = d_ngram_sums.repeat(top_windows.gram_counts, axis=0)
            _apply_sparse_gradients(
                embedding_optimizers[1], top_windows.gram_slots, d_ngrams, lr
            )


def _apply_sparse_gradients(
    optimizer: AdamOptimizer, slots: np.ndarray, gradients: np.ndarray, lr: float
) -> None:
    unique_slots, inverse = np.unique(slots, return_inverse=True)
    gradient_sums = np.zeros((len(unique_slots), gradients.shape[1]), gradients.dtype)
    np.add.at(gradient_sums, inverse, gradients)
    optimizer.step(gradient_sums, lr, unique_slots)
