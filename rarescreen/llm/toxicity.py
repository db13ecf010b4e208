"""A toxicity classifier: logistic regression on hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal (McMahan et al. 2013). Per-feature learning rates let it
learn a rare slur quickly while common words converge, and L1 regularization keeps nearly all
weights at exactly zero. Examples are partitioned into shards that train in parallel, and Spark
averages their weights. The few nonzero weights are broadcast, so scoring needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarescreen.functions.columns import named
from rarescreen.functions.draws import random_uniform
from rarescreen.llm.arrays import HASH_MULTIPLIER, mark_run_starts, split_words
from rarescreen.llm.corpus import batch_by_size, iter_rows, text_or_empty, unnest_rows
from rarescreen.runtime import broadcast_if_small

THRESHOLD = 0.3
MAX_EXAMPLES = 200_000
SHARD_BYTES = 24 << 20
_BIAS_INDEX = 0
# Thresholds on how many distinct words in a text share a stem. Each one reached adds a feature.
_STEM_FORMS = (1, 2, 4)
_BATCH_BYTES = 2 << 20
_TEXT_OVERHEAD = 256


@dataclass(frozen=True)
class NgramHasher:
    """Hashes n-grams of up to ``order`` words, and word pairs separated by up to ``skips`` words.

    Individual inflections and compounds of an insult are too rare to learn, so each word also
    contributes its stems: its prefixes of each length in ``stems`` that is shorter than the word.

    Features are binary. Unigrams hash into one half of the ``2**bits`` feature space and the far
    more numerous multi-word features into the other, so collisions cannot overwhelm the unigrams.
    Feature 0 is the bias and is present in every text.
    """

    bits: int = 22
    order: int = 2
    skips: int = 2
    stems: tuple[int, ...] = (4, 5, 6, 7)

    def __post_init__(self) -> None:
        if not (
            4 <= self.bits <= 24
            and min([self.order, *self.stems]) >= 1
            and self.skips >= 0
        ):
            raise ValueError(f"unusable features: {self}")

    def of(self, texts: Sequence[bytes]) -> Iterator[np.ndarray]:
        """Yield the sorted feature indices of each text."""
        for batch in batch_by_size(
            texts, lambda text: len(text) + _TEXT_OVERHEAD, _BATCH_BYTES
        ):
            entries = np.concatenate([*self._entries(batch)])
            entries.sort()
            entries = entries[mark_run_starts(entries)]
            text_starts = np.flatnonzero(mark_run_starts(entries >> 32))
            yield from np.split(entries.astype(np.int32), text_starts[1:])

    def _entries(self, texts: Sequence[bytes]) -> Iterator[np.ndarray]:
        """Yield arrays of entries packed as ``text_index << 32 | feature_index``."""
        lowercased = [text.decode(errors="replace").lower().encode() for text in texts]
        terms, term_ids, word_counts = split_words(lowercased)
        hashes = _hash_terms(terms)[term_ids]
        text_keys = np.arange(len(texts)) << 32
        word_text_keys = np.repeat(text_keys, word_counts)
        ngram_offset = 1 << self.bits - 1

        def pack_within_texts(gram_hashes: np.ndarray, distance: int) -> np.ndarray:
            return (
                word_text_keys[distance:] | ngram_offset | self._slots(gram_hashes)
            )[word_text_keys[distance:] == word_text_keys[:-distance]]

        yield text_keys | _BIAS_INDEX
        yield word_text_keys | self._slots(hashes).clip(_BIAS_INDEX + 1)
        yield from self._stem_entries(
            terms.cast(pa.large_string()), np.sort(word_text_keys | term_ids)
        )
        gram_hashes = hashes
        for distance in range(1, self.order):
            gram_hashes = (
                gram_hashes[:-1] * HASH_MULTIPLIER + hashes[distance:]
            ) * HASH_MULTIPLIER
            yield pack_within_texts(gram_hashes, distance)
        for distance in range(2, self.skips + 2):
            yield pack_within_texts(
                (~hashes[:-distance] * HASH_MULTIPLIER + hashes[distance:])
                * HASH_MULTIPLIER,
                distance,
            )

    def _stem_entries(
        self, terms: pa.Array, occurrences: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield stem entries from sorted ``occurrences`` packed as ``text_index << 32 | term_id``."""
        occurrences = occurrences[mark_run_starts(occurrences)]
        term_ids = occurrences & 0xFFFFFFFF
        text_keys = occurrences - term_ids
        term_lengths = pc.utf8_length(terms).to_numpy()[term_ids]
        for length in self.stems:
            stems = pc.utf8_slice_codeunits(terms, 0, length).dictionary_encode()
            stem_features = self._slots(~_hash_terms(stems.dictionary))[
                stems.indices.to_numpy()
            ]
            entries = np.sort(
                (text_keys | stem_features[term_ids])[term_lengths > length]
            )
            run_starts = np.flatnonzero(mark_run_starts(entries))
            form_counts = np.diff(run_starts, append=len(entries))
            for level, min_forms in enumerate(_STEM_FORMS):
                yield entries[run_starts[form_counts >= min_forms]] ^ level

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to indices within one half of the feature space."""
        return (hashes >> np.uint64(65 - self.bits)).view(np.int64)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-proximal with per-feature learning rate ``alpha / (beta + sqrt(sum(gradient**2)))``."""

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 9.0
    l2: float = 0.01
    epochs: int = 8
    seed: int = 42

    def fit(
        self, examples: Sequence[np.ndarray], labels: Sequence[int], num_features: int
    ) -> np.ndarray:
        """Train on one example at a time, shuffling each epoch, and return ``num_features`` weights."""
        z_sums = np.zeros(num_features, np.float32)
        squared_grad_sums = np.zeros(num_features, np.float32)
        rng = np.random.default_rng(self.seed)
        for _ in range(self.epochs):
            for i in rng.permutation(len(examples)):
                features = examples[i].astype(np.intp)
                z = z_sums[features]
                n = squared_grad_sums[features]
                weights = self._weights(z, n)
                gradient = _sigmoid(float(weights.sum())) - labels[i]
                new_n = n + gradient**2
                z_sums[features] = (
                    z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
                )
                squared_grad_sums[features] = new_n
        return self._weights(z_sums, squared_grad_sums)

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model of at most ``2**grams.bits`` ``features`` and their nonzero ``weights``."""

    grams: NgramHasher
    features: np.ndarray
    weights: np.ndarray

    def score(
        self, docs: DataFrame, threshold: float = THRESHOLD, text_col: str = "text"
    ) -> DataFrame:
        """Return every row with a full-text ``score`` from 0 to 1 and a 0/1 ``predicted`` label.

        Texts that are null or have no words are scored on the bias alone. A score equal to
        ``threshold`` counts as toxic.
        """
        score = F.col("score")
        output_cols = {"score": score, "predicted": (score >= threshold).cast("int")}
        return unnest_rows(self._scored(docs, text_col), output_cols)

    def drop_toxic(
        self, docs: DataFrame, threshold: float = THRESHOLD, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return unnest_rows(
            self._scored(docs, text_col).filter(F.col("score") < threshold)
        )

    def _scored(self, docs: DataFrame, text_col: str) -> DataFrame:
        hasher = self.grams
        model_bc = docs.sparkSession.sparkContext.broadcast(
            (self.features, self.weights)
        )

        @F.arrow_udf("double")
        def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            weights = np.zeros(1 << hasher.bits, np.float32)
            weights.put(*model_bc.value)
            for texts in batches:
                features = hasher.of(text.as_py() for text in texts)
                margins = (
                    weights.take(indices).sum(dtype=float) for indices in features
                )
                yield pa.array(map(_sigmoid, margins), pa.float64())

        text = text_or_empty(text_col).cast("binary")
        return docs.select(F.struct("*").alias("row"), score_texts(text).alias("score"))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    hasher: NgramHasher = NgramHasher(),
    optimizer: Ftrl = Ftrl(),
    max_examples: int = MAX_EXAMPLES,
    shard_bytes: int = SHARD_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train on the documents labelled 0 or 1 in ``labels``, using only their text as input.

    If there are more than ``max_examples`` labelled ids, a hash sample of about that size is used.
    Each task trains on about ``shard_bytes`` of text. Null ids and other labels are ignored, an id
    with both labels is treated as toxic, and duplicate rows count once. With no training examples,
    the model classifies nothing as toxic.
    """
    valid_labels = (
        labels.select(
            named(id_col).alias("id"), named(label_col).cast("int").alias("label")
        )
        .filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    num_labelled = valid_labels.count()
    valid_labels = valid_labels.filter(
        random_uniform(optimizer.seed, "toxicity", "id") * num_labelled < max_examples
    )
    text = text_or_empty(text_col).cast("binary")
    texts = docs.select(named(id_col).alias("id"), text.alias("text"))
    examples = texts.join(
        broadcast_if_small(valid_labels, 32 * min(num_labelled, max_examples)), "id"
    )
    total_bytes = examples.agg(F.sum(F.octet_length("text") + _TEXT_OVERHEAD)).first()[
        0
    ]
    if total_bytes is None:
        return ToxicityModel(
            hasher, np.array([_BIAS_INDEX]), np.array([-np.inf], np.float32)
        )
    num_shards = math.ceil(total_bytes / shard_bytes)

    def fit_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(
            {(text, label, doc) for doc, text, label, _ in iter_rows(batches)}
        )
        shard_texts, shard_labels, _ = zip(*rows)
        weights = optimizer.fit(
            [*hasher.of(shard_texts)], shard_labels, 1 << hasher.bits
        )
        features = np.flatnonzero(weights).astype(np.int32)
        yield pa.record_batch({"feature": features, "weight": weights[features]})

    avg_weights = (
        examples.withColumn(
            "shard", F.pmod(F.xxhash64("id"), F.lit(num_shards)).cast("int")
        )
        .repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(fit_shard, "feature int, weight float")
        .groupBy("feature")
        .agg((F.sum("weight") / num_shards).cast("float").alias("weight"))
        .toArrow()
        .sort_by("feature")
    )
    return ToxicityModel(
        hasher, avg_weights["feature"].to_numpy(), avg_weights["weight"].to_numpy()
    )


def _hash_terms(terms: pa.Array) -> np.ndarray:
    term_bytes = terms.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, term_bytes), np.uint64, len(terms))


def _sigmoid(margin: float) -> float:
    odds = math.exp(-abs(margin))
    return (1 if margin >= 0 else odds) / (1 + odds)
