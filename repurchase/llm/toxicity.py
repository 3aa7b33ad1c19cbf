"""Toxicity scoring with a sentence-level SVM, using a subsequence kernel and a Nystroem approximation.

Training uses multiple-instance learning (Andrews et al., 2002), since labels apply to whole texts: every sentence of a
clean text is negative, and the highest-scoring sentence of a toxic text is positive. A text may be a single labelled
sentence. Logistic regression then calibrates a document's sentence margins into a document score.
"""

import logging
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repurchase.llm.arrays import (
    mix64,
    lengths_to_run_ids,
    concat_ranges,
    find_run_starts,
    sorted_distinct,
)
from repurchase.llm.columns import BatchFunction, with_computed_columns
from repurchase.llm.linear import fit_logistic, fit_svm, sigmoid
from repurchase.llm.sampling import bounded_sample, collect_labelled
from repurchase.llm.string_kernel import (
    LandmarkKernel,
    Sentences,
    normalize_words,
    split_sentences,
)
from repurchase.llm.words import WordCache

log = logging.getLogger(__name__)

_PASSES = 3
_INFORMATIVE_THRESHOLD = 3.0
_STEM_LENGTH = 5
_NUM_TEXT_FEATURES = 3


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 4000
) -> DataFrame:
    """Return (text, label) for at most `sample_rows` labelled documents, with balanced classes where possible.

    Null ids, labels and texts are skipped. A document with conflicting labels is treated as toxic.
    """
    doc_labels = (
        labels.where(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("label"))
    )
    texts = docs.select("doc_id", "text").dropna()
    sampled = bounded_sample(
        doc_labels.join(docs, "doc_id", "left_semi"),
        F.col("doc_id"),
        sample_rows,
        F.col("label"),
    )
    return texts.join(F.broadcast(sampled), "doc_id").select("text", "label").distinct()


@dataclass(frozen=True)
class ToxicityModel:
    """Kernel SVM. A sentence's margin is the dot product of its landmark kernel values and `weights`, plus `bias`."""

    landmarks: list[str]
    weights: np.ndarray
    bias: float
    calibration: np.ndarray

    @classmethod
    def fit(
        cls,
        sample: DataFrame,
        num_landmarks: int = 256,
        sample_bytes: int = 16 * 2**20,
        sample_sentences: int | None = 3000,
    ) -> Self:
        """Train on at most `sample_bytes` of a bounded sample of (text, label), where 1 is toxic and 0 is clean.

        Each SVM pass resamples at most `sample_sentences` toxic sentences. The negatives start as a random sample of
        that size, and each pass adds up to as many hard negatives. With None, every pass trains on all positives and
        negatives, and memory usage grows with their count times `num_landmarks`.

        If either class has no words, the model scores every text as the share of toxic labels, smoothed towards 0.5.
        """
        texts, labels = collect_labelled(sample.dropna(), sample_bytes)
        train_set = _TrainingSet(texts, labels)
        if len(set(train_set.is_toxic)) < 2 or not (
            landmarks := train_set.telling_words(num_landmarks)
        ):
            log.warning(
                "No toxic and clean texts to tell apart; all texts get the same score."
            )
            odds = (sum(labels) + 1) / (len(labels) - sum(labels) + 1)
            return cls(
                [],
                np.zeros(0),
                -1.0,
                np.append(np.zeros(_NUM_TEXT_FEATURES), np.log(odds)),
            )
        weights, bias, margins = train_set.fit_machine(landmarks, sample_sentences)
        return cls(
            landmarks,
            weights,
            bias,
            fit_logistic(
                _compute_text_features(margins, train_set.sentences), train_set.is_toxic
            ),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, from 0 to 1, and `toxic_sentences`, the number of sentences with a positive margin.

        Texts are not truncated. Null and empty texts score like a short clean text. Rows are scored independently, so
        duplicate rows, nulls in other columns and empty tables pass through.
        """
        return with_computed_columns(
            docs,
            F.col("text"),
            "score double, toxic_sentences long",
            self._start_task,
            2 * 2**20,
        )

    def _start_task(self) -> BatchFunction:
        kernel = LandmarkKernel(self.landmarks)
        score_words = WordCache(
            lambda words: pa.array(
                kernel.weigh(normalize_words(words).to_pylist(), self.weights)
            )
        )

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            sentences = split_sentences(texts)
            margins = (
                np.add.reduceat(
                    score_words(sentences.words).to_numpy(), sentences.first_words[:-1]
                )
                + self.bias
            )
            logits = (
                _compute_text_features(margins, sentences) * self.calibration[:-1]
            ).sum(axis=1) + self.calibration[-1]
            toxic_text_ids = lengths_to_run_ids(np.diff(sentences.first_sentences))[
                margins > 0
            ]
            return [sigmoid(logits), np.bincount(toxic_text_ids, minlength=len(texts))]

        return score_batch


def _compute_text_features(margins: np.ndarray, sentences: Sentences) -> np.ndarray:
    """Compute each text's maximum, total and length-normalized excess of sentence margins over the clean margin.

    Repeated sentences have identical margins, so they are deduplicated by margin within each text.
    """
    num_texts = len(sentences.first_sentences) - 1
    text_ids = lengths_to_run_ids(np.diff(sentences.first_sentences))
    is_first = ~pd.Index(mix64(text_ids) + margins.view(np.uint64)).duplicated()
    text_ids = text_ids[is_first]
    margins = margins[is_first]
    word_counts = np.bincount(
        text_ids, np.diff(sentences.first_words)[is_first], num_texts
    )
    total_excess = np.bincount(text_ids, np.maximum(margins + 0.5, 0), num_texts)
    max_excess = np.zeros(num_texts)
    np.maximum.at(max_excess, text_ids, np.minimum(margins + 1, 2))
    return np.column_stack(
        [
            max_excess,
            np.log1p(total_excess),
            np.log1p(100 * total_excess / (word_counts + 20)),
        ]
    )


class _TrainingSet:
    """The tokenized sentences of a labelled sample."""

    def __init__(self, texts: list[str], labels: list[int]):
        self.is_toxic = np.array(
            [label == 1 for text, label in zip(texts, labels, strict=True) if text],
            bool,
        )
        self.sentences = split_sentences(
            pa.array([text for text in texts if text], pa.string())
        )
        raw_words = self.sentences.words.dictionary_encode()
        normalized = normalize_words(raw_words.dictionary).dictionary_encode()
        self._vocabulary = normalized.dictionary.to_pylist()
        self._words = normalized.indices.to_numpy()[raw_words.indices.to_numpy()]
        self._lengths = np.diff(self.sentences.first_words)
        self._text_of_sentence = lengths_to_run_ids(
            np.diff(self.sentences.first_sentences)
        )
        # An inflected form may be too rare to be informative on its own, so add the score of its stem (prefix).
        stems = (
            pc.utf8_slice_codeunits(normalized.dictionary, 0, _STEM_LENGTH)
            .dictionary_encode()
            .indices.to_numpy()
        )
        self._leaning = self._leanings(np.arange(len(stems))) + self._leanings(
            stems
        ).clip(0, _INFORMATIVE_THRESHOLD)

    def telling_words(self, count: int) -> list[str]:
        """Select landmarks: mainly the words most associated with toxicity, plus the most frequent for contrast."""
        most_toxic = np.argsort(-self._leaning, kind="stable")[: count - count // 8]
        most_frequent = np.argsort(-np.bincount(self._words), kind="stable")[
            : count // 8
        ]
        return sorted(
            {self._vocabulary[word_id] for word_id in [*most_toxic, *most_frequent]}
            - {""}
        )

    def fit_machine(
        self, landmarks: list[str], sample_sentences: int | None
    ) -> tuple[np.ndarray, float, np.ndarray]:
        """Fit the SVM and return its weights, its bias and the margins of all sentences.

        Positives are the sentences of toxic texts that contain an informative word, plus the highest-scoring sentence
        of each toxic text. If most toxic texts contain such a word, the rest are excluded as probably mislabelled.
        Negatives are a random sample of clean sentences, extended by hard negative mining on each pass.
        """
        kernel = LandmarkKernel(landmarks)
        rng = np.random.default_rng(0)
        eigenvalues, eigenvectors = np.linalg.eigh(kernel(landmarks).astype(float))
        nystroem = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
            eigenvalues[eigenvalues > 1e-6]
        )

        in_toxic = self.is_toxic[self._text_of_sentence]
        sentence_starts = self.sentences.first_words[:-1]
        margins = np.maximum.reduceat(self._leaning[self._words], sentence_starts)
        informative = np.flatnonzero(in_toxic & (margins > _INFORMATIVE_THRESHOLD))
        clean = np.flatnonzero(~in_toxic)
        matched_texts = np.unique(self._text_of_sentence[informative])
        positive_texts = (
            matched_texts
            if 2 * len(matched_texts) > self.is_toxic.sum()
            else np.flatnonzero(self.is_toxic)
        )
        negatives = rng.permutation(clean)[:sample_sentences]
        for _ in range(_PASSES):
            top_scoring = np.lexsort([-margins, self._text_of_sentence])[
                self.sentences.first_sentences[positive_texts]
            ]
            positives = rng.permutation(np.union1d(informative, top_scoring))[
                :sample_sentences
            ]
            negatives = np.union1d(
                negatives,
                clean[np.argsort(-margins[clean], kind="stable")[:sample_sentences]],
            )
            pos_rows = self._kernel_rows(positives, kernel)
            rows = [
                pos_rows,
                pos_rows + self._disguises(positives, kernel, rng),
                self._kernel_rows(negatives, kernel),
            ]
            solution = fit_svm(
                np.concatenate(rows) @ nystroem,
                np.repeat([True, True, False], list(map(len, rows))),
            )
            weights = nystroem @ solution[:-1]
            bias = float(solution[-1])
            margins = (
                np.add.reduceat(
                    kernel.weigh(self._vocabulary, weights)[self._words],
                    sentence_starts,
                )
                + bias
            )
        return weights, bias, margins

    def _leanings(self, group_ids: np.ndarray) -> np.ndarray:
        """Return, per word, the signed log-likelihood ratio (nats) that its group raises toxicity odds over 4x."""
        pairs = sorted_distinct(
            np.repeat(self._text_of_sentence, self._lengths) << 32
            | group_ids[self._words]
        )
        pair_groups = pairs & 0xFFFFFFFF
        in_toxic = self.is_toxic[pairs >> 32]
        counts = (
            np.stack(
                [
                    np.bincount(pair_groups, mask, len(group_ids))
                    for mask in (in_toxic, ~in_toxic)
                ]
            )
            + 1e-9
        )
        odds = counts.sum(axis=1, keepdims=True) * [[4], [1]] + 1
        expected = counts.sum(axis=0) * odds / odds.sum()
        return (
            np.sign(counts[0] - expected[0])
            * (counts * np.log(counts / expected)).sum(axis=0)
        )[group_ids]

    def _kernel_rows(
        self, sentence_ids: np.ndarray, kernel: LandmarkKernel
    ) -> np.ndarray:
        word_ids = self._words[
            concat_ranges(
                self.sentences.first_words[sentence_ids], self._lengths[sentence_ids]
            )
        ]
        row_ids = lengths_to_run_ids(self._lengths[sentence_ids])
        rows = np.zeros((len(sentence_ids), kernel.landmarks), np.float32)
        for batch in np.array_split(
            np.arange(len(word_ids)), 1 + len(word_ids) // 2**14
        ):
            unique_ids, inverse = np.unique(word_ids[batch], return_inverse=True)
            starts = find_run_starts(row_ids[batch])
            values = kernel(
                [self._vocabulary[word_id] for word_id in unique_ids.tolist()]
            )
            rows[row_ids[batch][starts]] += [
                values[run].sum(axis=0) for run in np.split(inverse, starts[1:])
            ]
        return rows

    def _disguises(
        self, sentence_ids: np.ndarray, kernel: LandmarkKernel, rng: np.random.Generator
    ) -> np.ndarray:
        """Return each sentence's kernel row delta from obfuscating its most toxic word with an inserted character."""
        original_words, obfuscated_words = [], []
        for start, length in zip(
            self.sentences.first_words[sentence_ids],
            self._lengths[sentence_ids],
            strict=True,
        ):
            word_ids = self._words[start : start + length]
            word = self._vocabulary[word_ids[self._leaning[word_ids].argmax()]]
            position = rng.integers(1, max(len(word), 2))
            original_words.append(word)
            obfuscated_words.append(f"{word[:position]}#{word[position:]}")
        return kernel(obfuscated_words) - kernel(original_words)
