"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and each bit is predicted by a binary classifier on hashed byte n-grams. Decoding is
loss-weighted (Escalera, Pujol and Radeva, 2010): a text's distance from a codeword is the mean loss of the classifiers,
each weighted by its reliability on that language. This makes predictions robust to a few misclassified bits.
"""

import logging
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repurchase.llm.arrays import to_byte_buffer, slice_by_size, sorted_distinct
from repurchase.llm.columns import BatchFunction, with_computed_columns
from repurchase.llm.linear import sigmoid
from repurchase.llm.sampling import bounded_sample
from repurchase.storage import IntermediateTables

log = logging.getLogger(__name__)

UNDETERMINED = "und"

_MAX_NGRAM_SIZE = 4
_HASH_BITS = 17
_EPOCHS = 3
_TEXTS_PER_TASK = 1500
# Preserve ASCII letters and non-ASCII bytes; map ASCII digits, punctuation and whitespace to a space.
_BYTE_NORMALIZATION_TABLE = np.array(
    [byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)],
    np.uint32,
)


def has_letter(text: Column) -> Column:
    """Return whether the text contains a Unicode letter, which is required to identify its language."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def build_codewords(n_languages: int) -> np.ndarray:
    """Build a -1/+1 codeword per language: an exhaustive code for up to six languages, else the best random code."""
    if n_languages <= 6:
        splits = np.arange(1, max(2, 2 ** max(n_languages - 1, 0)))
        return 2 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    balanced_code = np.tile(
        np.arange(n_languages)[:, None] % 2 * 2.0 - 1,
        math.ceil(10 * math.log2(n_languages)),
    )
    rng = np.random.default_rng(0)
    codes = (rng.permuted(balanced_code, axis=0) for _ in range(50))
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max()
    ).astype(int)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. `weights` has one column per bit; `code` and `reliability` have one row per language."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def identify(self, docs: DataFrame, min_lead: float = 0.1) -> DataFrame:
        """Add `lang_pred`, its `score` from 0 to 1, and `ambiguous` if the top two scores differ by under `min_lead`.

        Ties are broken alphabetically. Text that is null or has no letters is labelled "und" with score 0 and is not
        ambiguous, as is all text if the model has no languages. Rows are processed independently, so duplicate rows,
        nulls in other columns and empty tables pass through.
        """
        # The broadcast holds at most 100 classifiers of 2 ** 17 weights each.
        broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(self))

        def make_predictor() -> BatchFunction:
            return partial(
                LanguageModel(**broadcast_model.value)._judge, min_lead=min_lead
            )

        valid_text = F.when(has_letter(F.col("text")), F.col("text"))
        return with_computed_columns(
            docs,
            valid_text,
            "lang_pred string, score double, ambiguous boolean",
            make_predictor,
        )

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert rows of classifier margins to language probabilities. The nearest codeword gets the highest."""
        distances = sum(
            np.logaddexp(0, -bit * margins) @ (self.reliability * (self.code == bit)).T
            for bit in (-1, 1)
        )
        # Codewords differ in about half their bits, so twice the distance is on the scale of one classifier's log-odds.
        likelihoods = np.exp(-2 * (distances - distances.min(axis=1, keepdims=True)))
        return likelihoods / likelihoods.sum(axis=1, keepdims=True)

    def _judge(self, texts: pa.Array, min_lead: float) -> list:
        if not self.languages:
            return [
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                np.zeros(len(texts), bool),
            ]
        probs = self.decode(
            np.array(
                [
                    _compute_margins(self.weights, ngrams)
                    for ngrams in _hash_ngrams(texts)
                ],
                float,
            )
        ).round(12)
        runner_up, best = np.sort(np.pad(probs, [(0, 0), (1, 0)]))[:, -2:].T
        is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
        predictions = pc.if_else(
            is_valid, pa.array(self.languages).take(probs.argmax(axis=1)), UNDETERMINED
        )
        return [predictions, best * is_valid, is_valid & (best - runner_up < min_lead)]


def train_language_model(docs: DataFrame, sample_rows: int = 6000) -> LanguageModel:
    """Train on `text` and `lang`, using a sample of at most `sample_rows` rows stratified equally by language.

    Each task trains on one shard of the sample, and the resulting weights are averaged. Rows with no language label or
    no letters are skipped.
    """
    labelled = docs.select("text", "lang").filter(has_letter(F.col("text")))
    with IntermediateTables(docs.sparkSession, "languages") as staging:
        sample = staging.materialize(
            bounded_sample(labelled, F.col("text"), sample_rows, F.col("lang")),
            "sample",
        )
        lang_counts = dict(sample.groupBy("lang").count().collect())
        languages = sorted(lang_counts)
        code = build_codewords(len(lang_counts))
        if not languages:
            log.warning(
                "No text has a language to learn from; all texts will be %r.",
                UNDETERMINED,
            )
        n_shards = math.ceil(sum(lang_counts.values()) / _TEXTS_PER_TASK) or 1
        sharded = sample.withColumn(
            "share", F.pmod(F.xxhash64("text"), F.lit(n_shards)).cast("int")
        )
        shard_models = (
            sharded.repartitionById(n_shards, "share")
            .groupBy("share")
            .applyInArrow(
                lambda shard: _train_partition(shard, languages, code),
                "weights binary, hits binary",
            )
        )
        weights, hits = np.zeros((2**_HASH_BITS, code.shape[1]), np.float32), np.ones(
            code.shape
        )
        for shard_model in shard_models.collect():
            weights += (
                np.frombuffer(shard_model.weights, np.float32).reshape(weights.shape)
                / n_shards
            )
            hits += np.frombuffer(shard_model.hits).reshape(hits.shape)
    return LanguageModel(
        languages, code, weights, hits / hits.sum(axis=1, keepdims=True)
    )


def _train_partition(
    shard: pa.Table, languages: list[str], code: np.ndarray
) -> pa.Table:
    """Train on one shard, augmented with a short excerpt of each text so that the model also handles short inputs."""
    sorted_shard = shard.sort_by([("text", "ascending"), ("lang", "ascending")])
    rng = np.random.default_rng(0)
    texts = sorted_shard["text"].combine_chunks()
    excerpts = pa.array([_sample_excerpt(text.as_py(), rng) for text in texts])
    labels = np.tile(pc.index_in(sorted_shard["lang"], pa.array(languages)), 2)
    weights, is_correct = _train_bit_classifiers(
        _hash_ngrams(texts) + _hash_ngrams(excerpts), code[labels], rng
    )
    hits = np.zeros(code.shape)
    np.add.at(hits, labels, is_correct)
    return pa.table({"weights": [weights.tobytes()], "hits": [hits.tobytes()]})


def _hash_ngrams(texts: pa.Array) -> list[np.ndarray]:
    """Return each text's distinct byte n-gram hashes, for n from 2 to `_MAX_NGRAM_SIZE`."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.fill_null("")), "  ", " "
    )
    features = []
    for batch_slice in slice_by_size(pc.binary_length(padded).to_numpy(), 2**16):
        data, offsets = to_byte_buffer(padded[batch_slice])
        # Trailing padding prevents an n-gram from including letters of the next text.
        normalized = np.append(
            _BYTE_NORMALIZATION_TABLE[data], np.full(_MAX_NGRAM_SIZE, 0x20, np.uint32)
        )
        row_prefixes = np.arange(len(offsets), dtype=np.uint32) << _HASH_BITS
        byte_prefixes = np.repeat(row_prefixes[:-1], np.diff(offsets))
        is_valid_start = np.ones(len(data), bool)
        is_valid_start[offsets[1:] - 1] = is_valid_start[offsets[1:] - 2] = False
        ngrams, keys = normalized[: len(data)], []
        for n in range(2, _MAX_NGRAM_SIZE + 1):
            ngrams = ngrams << 8 | normalized[n - 1 : n - 1 + len(data)]
            keys.append(
                (byte_prefixes | ngrams * np.uint32(0x9E3779B1) >> 32 - _HASH_BITS)[
                    is_valid_start
                ]
            )
        keys = sorted_distinct(np.concatenate(keys))
        features += np.split(
            keys & 2**_HASH_BITS - 1, np.searchsorted(keys, row_prefixes[1:-1])
        )
    return features


def _compute_margins(weights: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
    return np.full(len(ngrams), len(ngrams) ** -0.5, np.float32) @ weights.take(
        ngrams, axis=0
    )


def _sample_excerpt(text: str, rng: np.random.Generator) -> str:
    words = text.split()
    start = rng.integers(len(words))
    return " ".join(words[start : start + rng.integers(2, 10)])


def _train_bit_classifiers(
    features: list[np.ndarray], targets: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Fit a logistic regression per bit with AdaGrad. Return the weights and each example's last-epoch correct bits."""
    weights = np.zeros((2**_HASH_BITS, targets.shape[1]), np.float32)
    squared_grad_sums = np.full(2**_HASH_BITS, 0.01, np.float32)
    is_correct = np.zeros(targets.shape, bool)
    for _ in range(_EPOCHS):
        for i in rng.permutation(len(features)):
            ngrams = features[i]
            signed_margins = targets[i] * _compute_margins(weights, ngrams)
            is_correct[i] = signed_margins > 0
            if signed_margins.min() < 6:
                neg_gradient = (
                    targets[i] * sigmoid(-signed_margins) / math.sqrt(len(ngrams))
                ).astype(np.float32)
                squared_grad_sums[ngrams] += np.mean(neg_gradient**2)
                weights[ngrams] += (
                    neg_gradient / np.sqrt(squared_grad_sums[ngrams])[:, None]
                )
    return weights, is_correct
