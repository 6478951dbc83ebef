"""Language identification by averaged hashed subword embeddings (Joulin et al., 2017).

Each word is split into character n-grams, which are hashed to rows of one embedding table. A text
is represented by the mean of its rows, and a linear softmax classifier predicts the language. The
model is trained by stochastic gradient descent on a bounded sample of full texts, then broadcast
for inference. Executors hash the sample once into a checkpoint, which training streams back in
small partitions.

Scores are calibrated on a holdout set. A softmax can only choose among the languages it was trained
on, so scores are also scaled down when few of a text's subwords were seen in training. A text in an
unknown script is therefore rejected, even by a single-language model.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import chain, cycle, islice, pairwise, product, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.batches import (
    EncodedWords,
    map_texts,
    lengths_to_offsets,
    release_memory,
    segment_sums,
    splitmix64,
    split_words,
)
from hirelake.session import checkpoint

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
_BUCKET_BITS = 18
_SUBWORD_LENGTHS = (1, 2, 3, 4)
# Each sampled text is used in full and as an excerpt of this many randomly placed character runs.
_RUNS, _RUN_CHARACTERS = 16, 8
_EXAMPLE_SIZE = _RUNS * _RUN_CHARACTERS * len(_SUBWORD_LENGTHS)
# Excerpt sizes used in training, so that the model handles single words as well as full pages.
_VIEW_SIZES = (32, 64, 128, _EXAMPLE_SIZE)
# Approximate limit on the bucket counts (eight bytes each) in a fetched partition of full texts.
_FETCHED_BUCKETS = 1 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    ``max_documents`` caps the sample, which is balanced across languages. Every subword of a
    sampled text is used; only a 2 kB excerpt stays in memory, for training on short inputs.
    ``precision`` is the required precision of accepted predictions on the full texts of the
    calibration holdout set, within sampling error.
    """

    max_documents: int = 12_000
    dimensions: int = 16
    steps: int = 3000
    batch_size: int = 16
    learning_rate: float = 2.0
    precision: float = 0.99


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``embeddings`` has one 1 MB row per dimension.

    Logits are scaled by ``sharpness * n / (n + half_evidence)`` for a text of n subwords.
    ``familiar`` is 1 for buckets with above-average frequency in training, and ``usual_share`` is
    the median fraction of a text's subwords in those buckets, per language. A prediction is
    accepted if its score is at least ``threshold``.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray | None
    weights: np.ndarray
    familiar: np.ndarray | None
    usual_share: np.ndarray
    sharpness: float = 1.0
    half_evidence: float = 0.0
    threshold: float = 0.0

    def probabilities(
        self, mean_embeddings: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        length_factor = subword_counts / np.maximum(
            subword_counts + self.half_evidence, 1
        )
        return _softmax(
            mean_embeddings @ self.weights * (self.sharpness * length_factor[:, None])
        )

    def likeliest(
        self,
        mean_embeddings: np.ndarray,
        subword_counts: np.ndarray,
        coverage: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each text's most likely language, and its probability.

        The probability is scaled down when ``coverage``, the fraction of subwords in ``familiar``
        buckets, is below half the language's ``usual_share``.
        """
        probabilities = self.probabilities(mean_embeddings, subword_counts)
        predicted = probabilities.argmax(axis=1)
        min_coverage = self.usual_share[predicted] / 2
        coverage_factor = np.ones(len(predicted))
        np.divide(
            coverage, min_coverage, out=coverage_factor, where=coverage < min_coverage
        )
        return predicted, probabilities.max(axis=1) * coverage_factor


class _TrainingSample(NamedTuple):
    """The sampled ``(key, text)`` rows, which stay in Spark, and their driver-side metadata."""

    texts: DataFrame
    keys: np.ndarray
    labels: np.ndarray
    most_buckets: np.ndarray


class _TrainingExample(NamedTuple):
    """A sampled text's language label, excerpt subwords, and full bag of subwords."""

    label: int
    excerpt: np.ndarray
    bag: np.ndarray


def train_language_model(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on the ``(text, lang)`` rows that have a language and at least one letter.

    Sampling is by text hash, so it is deterministic and duplicate rows count once. With no valid
    rows, the model predicts only ``UNDETERMINED`` and accepts any text that contains a letter.
    Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    languages, sample = _draw_balanced_sample(labelled_df, config.max_documents)
    rng = np.random.default_rng(0)
    num_classes = max(len(languages), 1)
    model = LanguageModel(
        languages or (UNDETERMINED,),
        embeddings=np.zeros((config.dimensions, 1 << _BUCKET_BITS), np.float32),
        weights=rng.normal(size=(config.dimensions, num_classes)).astype(np.float32),
        familiar=np.zeros(1 << _BUCKET_BITS, np.float32),
        usual_share=np.zeros(num_classes),
    )
    if not languages:
        return model

    # Hold out every fifth example of each language, so its first four are always used for training.
    is_holdout = np.zeros(len(sample.labels), bool)
    for label in range(len(languages)):
        is_holdout[np.flatnonzero(sample.labels == label)[4::5]] = True
    _run_sgd(model, sample, np.flatnonzero(~is_holdout), config, rng)
    calibration_indices = np.flatnonzero(
        is_holdout if is_holdout.any() else ~is_holdout
    )
    model = _calibrate(
        model,
        _iter_examples(_checkpoint_examples(sample, calibration_indices)),
        config.precision,
    )
    release_memory()
    return model


def predict_language(text: Column | str, model: LanguageModel) -> Column:
    """Return a struct of each full text's ``lang``, ``score`` from 0 to 1, and ``accepted`` flag.

    A text that is null or has no letters is ``UNDETERMINED``, scores 0 and is rejected. Any other
    text gets its most likely language, even if rejected, with ties broken by name. Rows are scored
    independently, so duplicate rows, empty tables and extra columns need no special handling.
    """
    broadcast_table = SparkSession.active().sparkContext.broadcast(
        [*model.embeddings, model.familiar]
    )
    head = replace(model, embeddings=None, familiar=None)

    def predict(texts: pa.Array) -> pa.Array:
        words, buckets, offsets = _hash_subwords(texts)
        flat_buckets, offsets = buckets.ravel().astype(np.intp), offsets * len(
            _SUBWORD_LENGTHS
        )
        subword_counts = segment_sums(np.diff(offsets)[words.codes], words.offsets)
        word_sums = (
            segment_sums(dimension.take(flat_buckets), offsets)
            for dimension in broadcast_table.value
        )
        sums = np.array(
            [
                segment_sums(values.take(words.codes), words.offsets)
                for values in word_sums
            ]
        )
        means = sums / np.maximum(subword_counts, 1)
        predicted, score = head.likeliest(means[:-1].T, subword_counts, means[-1])

        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        fields = {
            "lang": pc.if_else(
                has_letter, pa.array(head.languages).take(predicted), UNDETERMINED
            ),
            "score": score * has_letter,
            "accepted": has_letter & (score >= head.threshold),
        }
        return pa.record_batch(fields).to_struct_array()

    return map_texts(
        text, predict, "struct<lang: string, score: double, accepted: boolean>"
    )


def _hash_subwords(texts: pa.Array) -> tuple[EncodedWords, np.ndarray, np.ndarray]:
    """Hash the subwords of each distinct word once.

    Returns the encoded words, a matrix with one row of buckets per character, and each word's row
    offset. Words are reduced to their letters and space-delimited; no subword extends past a space.
    """
    words = split_words(pc.utf8_lower(texts))
    letters = pc.utf8_trim(
        pc.replace_substring_regex(words.vocabulary, r"[^\pL\pM]+", " "), " "
    )
    lengths = pc.utf8_length(letters).to_numpy()
    joined = "".join(
        f" {word}" for word in letters.to_numpy(zero_copy_only=False) if word
    )
    padded = (joined + " " * max(_SUBWORD_LENGTHS)).encode("utf-32-le")
    code_points = np.frombuffer(padded, np.uint32).astype(np.uint64)

    buckets = np.empty((len(joined), len(_SUBWORD_LENGTHS)), np.int32)
    hashes = np.zeros(len(joined), np.uint64)
    word_ended = np.zeros(len(joined), bool)
    for step in range(max(_SUBWORD_LENGTHS)):
        next_chars = code_points[step : step + len(joined)]
        hashes = splitmix64(hashes + np.where(word_ended, 0, next_chars))
        buckets[:, step] = hashes >> np.uint64(64 - _BUCKET_BITS)
        word_ended |= (next_chars == ord(" ")) & (step > 0)
    # A space unigram carries no language signal, so map it to bucket 0, which is never trained.
    buckets[code_points[: len(joined)] == ord(" "), 0] = 0
    return words, buckets, lengths_to_offsets(lengths + (lengths > 0))


def _count_buckets(
    buckets: np.ndarray, weights: np.ndarray | None = None
) -> np.ndarray:
    """Return a two-row array of the distinct buckets and their counts."""
    distinct, inverse = np.unique(buckets, return_inverse=True)
    return np.array([distinct, np.bincount(inverse, weights)], np.uint32)


def _sample_excerpt(
    word_codes: np.ndarray, buckets: np.ndarray, offsets: np.ndarray, seed: int
) -> np.ndarray:
    """Return the subword buckets of character runs sampled at random positions in a text."""
    word_starts = lengths_to_offsets(offsets[word_codes + 1] - offsets[word_codes])
    if not word_starts[-1]:
        return np.zeros(_EXAMPLE_SIZE, np.int32)
    run_starts = np.random.default_rng(seed).integers(word_starts[-1], size=(_RUNS, 1))
    positions = (run_starts + np.arange(_RUN_CHARACTERS)).ravel() % word_starts[-1]
    word_indices = word_starts.searchsorted(positions, "right") - 1
    return buckets[
        offsets[word_codes[word_indices]] + positions - word_starts[word_indices]
    ].ravel()


def _bag_of_subwords(
    word_codes: np.ndarray, buckets: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the bucket counts for all subwords of a text."""
    word_codes, word_counts = np.unique(word_codes, return_counts=True)
    lengths = offsets[word_codes + 1] - offsets[word_codes]
    word_starts = lengths_to_offsets(lengths)
    positions = np.repeat(offsets[word_codes] - word_starts[:-1], lengths) + np.arange(
        word_starts[-1]
    )
    return _count_buckets(
        buckets[positions].ravel(),
        np.repeat(word_counts, lengths * len(_SUBWORD_LENGTHS)),
    )


def _extract_features(texts: pa.Array) -> pa.Array:
    """Serialize each text's excerpt, followed by its bag of subwords, as zlib-compressed bytes."""
    words, buckets, offsets = _hash_subwords(texts)
    examples = []
    for text, (start, end) in zip(texts, pairwise(words.offsets)):
        word_codes = words.codes[start:end]
        seed = xxhash.xxh3_64_intdigest(text.as_buffer())
        excerpt = _sample_excerpt(word_codes, buckets, offsets, seed)
        bag = _bag_of_subwords(word_codes, buckets, offsets)
        examples.append(
            zlib.compress(excerpt.tobytes() + bag.tobytes(), zlib.Z_BEST_SPEED)
        )
    return pa.array(examples, pa.binary())


def _draw_balanced_sample(
    labelled_df: DataFrame, max_documents: int
) -> tuple[tuple[str, ...], _TrainingSample | None]:
    """Return the languages and a sample with roughly equal numbers of distinct texts for each."""
    valid_df = labelled_df.select(
        F.col("text").cast("string").alias("text"),
        F.col("lang").cast("string").alias("lang"),
    ).filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    hashed_df = valid_df.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("text"), 11) / 2.0**53
    )
    counts = (
        hashed_df.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(
            f"more than {MAX_LANGUAGES} languages; is lang the right column?"
        )
    if not counts:
        return (), None

    # The uniform hash times the language's text count approximates a row's rank in that language,
    # so keeping the lowest ranks gives a balanced sample.
    count_by_lang = F.create_map(*(F.lit(value) for row in counts for value in row))
    sampled_df = checkpoint(
        hashed_df.withColumn("place", F.col("draw") * count_by_lang[F.col("lang")])
        .filter(F.col("place") < max_documents / len(counts))
        .dropDuplicates(["lang", "draw"])
        .withColumn("key", F.xxhash64("lang", "text"))
        .withColumn("bytes", F.octet_length("text").cast("long"))
    )
    metadata = (
        sampled_df.drop("text").orderBy("place", "lang").limit(max_documents).toArrow()
    )
    languages, labels = np.unique(metadata["lang"].to_numpy(), return_inverse=True)
    max_buckets = np.minimum(
        (metadata["bytes"].to_numpy() + 1) * len(_SUBWORD_LENGTHS), 1 << _BUCKET_BITS
    )
    texts = sampled_df.select("key", "text")
    keys = metadata["key"].to_numpy()
    return tuple(languages.tolist()), _TrainingSample(texts, keys, labels, max_buckets)


def _checkpoint_examples(sample: _TrainingSample, indices: np.ndarray) -> DataFrame:
    """Featurize the given sample rows and checkpoint them in order, in size-bounded partitions."""
    partition_ids = (
        lengths_to_offsets(sample.most_buckets[indices])[:-1] // _FETCHED_BUCKETS
    )
    assignments = {
        "key": sample.keys[indices],
        "label": sample.labels[indices],
        "turn": np.arange(len(indices)),
        "part": partition_ids.astype(np.int32),
    }
    # Safe to broadcast: one small row for each of at most ``max_documents`` texts.
    assignments_df = F.broadcast(
        sample.texts.sparkSession.createDataFrame(pa.table(assignments))
    )
    return checkpoint(
        sample.texts.join(assignments_df, "key")
        .repartitionById(int(partition_ids[-1]) + 1, "part")
        .sortWithinPartitions("turn")
        .select("label", map_texts("text", _extract_features, "binary"))
    )


def _iter_examples(stored: DataFrame) -> Iterator[_TrainingExample]:
    """Stream checkpointed examples in order, holding at most two partitions on the driver."""
    for label, compressed in stored.toLocalIterator(prefetchPartitions=True):
        features = np.frombuffer(zlib.decompress(compressed), np.uint32)
        yield _TrainingExample(
            label, features[:_EXAMPLE_SIZE], features[_EXAMPLE_SIZE:].reshape(2, -1)
        )


def _cycle_examples(
    sample: _TrainingSample, indices: np.ndarray
) -> Iterator[_TrainingExample]:
    """Cycle through the given rows indefinitely, fetching them once if they fit one partition."""
    stored = _checkpoint_examples(sample, indices)
    if sample.most_buckets[indices].sum() <= _FETCHED_BUCKETS:
        return cycle(_iter_examples(stored))
    return chain.from_iterable(map(_iter_examples, repeat(stored)))


def _run_sgd(
    model: LanguageModel,
    sample: _TrainingSample,
    indices: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> None:
    """Train the model in place with mini-batch SGD, decaying the learning rate linearly to zero.

    Each batch is used as full texts and then as excerpts of each size. Every text appears in at
    least one batch.
    """
    embeddings = np.ascontiguousarray(model.embeddings.T)
    weights = model.weights
    view_sizes = list(islice(cycle((None, *_VIEW_SIZES)), config.steps))
    examples = _cycle_examples(sample, rng.permutation(indices))
    batch_size = max(
        config.batch_size, math.ceil(len(indices) / max(view_sizes.count(None), 1))
    )
    class_counts = np.bincount(sample.labels[indices])
    bucket_freqs = np.zeros(len(embeddings))
    for step, size in enumerate(view_sizes):
        if not size:
            labels, excerpts, bags = map(list, zip(*islice(examples, batch_size)))
        else:
            start = size * rng.integers(_EXAMPLE_SIZE // size)
            bags = [
                _count_buckets(excerpt[start : start + size]) for excerpt in excerpts
            ]
        batch_indices = np.arange(len(bags))
        buckets, counts = np.hstack(bags)
        active_buckets, inverse = np.unique(buckets, return_inverse=True)
        term_freqs = np.zeros((len(bags), len(active_buckets)), np.float32)
        term_freqs[
            np.repeat(batch_indices, [bag.shape[1] for bag in bags]), inverse
        ] = counts
        term_freqs /= np.maximum(term_freqs.sum(axis=1, keepdims=True), 1)
        if not size:
            bucket_freqs[active_buckets] += (
                np.float32(1 / class_counts[labels]) @ term_freqs
            )

        mean_embeddings = term_freqs @ embeddings[active_buckets]
        errors = _softmax(mean_embeddings @ weights)
        errors[batch_indices, labels] -= 1
        learning_rate = config.learning_rate * (1 - step / config.steps) / len(bags)
        embeddings[active_buckets] -= (
            learning_rate * term_freqs.T @ (errors @ weights.T)
        )
        weights -= learning_rate * mean_embeddings.T @ errors
        embeddings[0] = 0
    model.embeddings[:] = embeddings.T
    model.familiar[1:] = bucket_freqs[1:] > bucket_freqs.mean()


def _calibrate(
    model: LanguageModel, examples: Iterable[_TrainingExample], precision: float
) -> LanguageModel:
    """Fit the temperature by maximum likelihood, then the lowest threshold meeting ``precision``.

    The temperature must suit any text length, so it is fitted on full texts and their excerpts.
    ``usual_share`` and the threshold apply to documents, so they are fitted on full texts only.
    """
    labels, sums, subword_counts, known_counts = [], [], [], []
    for label, excerpt, bag in examples:
        labels.append(label)
        for buckets, counts in (
            bag,
            *(_count_buckets(excerpt[:size]) for size in _VIEW_SIZES),
        ):
            sums.append(model.embeddings[:, buckets] @ counts)
            subword_counts.append(int(counts.sum()))
            known_counts.append(model.familiar[buckets] @ counts)
    subword_counts, num_views = np.array(subword_counts), 1 + len(_VIEW_SIZES)
    mean_embeddings = sums / np.maximum(subword_counts, 1)[:, None]
    coverage = known_counts / np.maximum(subword_counts, 1)
    labels, targets, full_text_rows = (
        np.array(labels),
        np.repeat(labels, num_views),
        np.s_[::num_views],
    )
    # Platt's soft targets prevent overconfidence when a small holdout set has no errors.
    smoothing = 1 / (len(targets) + 2)

    def cross_entropy(candidate: LanguageModel) -> float:
        log_probs = np.log(
            candidate.probabilities(mean_embeddings, subword_counts) + 1e-12
        )
        return -(
            (1 - smoothing) * log_probs[np.arange(len(targets)), targets].mean()
            + smoothing * log_probs.mean()
        )

    grid = product(2 ** np.arange(-3, 3.5, 0.5), (0, 16, 64, 256))
    model = min(
        (replace(model, sharpness=s, half_evidence=h) for s, h in grid),
        key=cross_entropy,
    )

    model = replace(
        model,
        usual_share=_class_medians(
            coverage[full_text_rows], labels, len(model.languages)
        ),
    )
    predicted, scores = model.likeliest(
        mean_embeddings[full_text_rows],
        subword_counts[full_text_rows],
        coverage[full_text_rows],
    )
    cutoff = lowest_precise_score(scores, predicted == labels, precision, len(labels))
    min_threshold = (1 + 1 / len(model.languages)) / 2
    # If the precision target holds down to the lowest score, there is no evidence for a cutoff.
    threshold = cutoff if cutoff > scores.min() else 0
    return replace(model, threshold=float(np.clip(threshold, min_threshold, precision)))


def _class_medians(
    values: np.ndarray, labels: np.ndarray, num_classes: int
) -> np.ndarray:
    """Return the median of each class. Classes with no values get the lowest of the medians."""
    medians = {label: np.median(values[labels == label]) for label in set(labels)}
    return np.array(
        [medians.get(label, min(medians.values())) for label in range(num_classes)]
    )


def lowest_precise_score(
    scores: np.ndarray, is_correct: np.ndarray, precision: float, num_documents: int
) -> float:
    """Return the lowest score cutoff that maintains ``precision`` on ``num_documents`` documents.

    Shortfalls within two standard errors are tolerated. Few predictions have mid-range scores, so
    a handful of chance errors would otherwise shift the threshold substantially.
    """
    descending_order = np.argsort(-scores, kind="stable")
    precision_at_k = np.cumsum(is_correct[descending_order]) / np.arange(
        1, len(is_correct) + 1
    )
    # Label noise caps the measurable precision, so scale the target by that of the top-scoring half.
    target = precision * precision_at_k[len(precision_at_k) // 2]
    margin = 2 * np.sqrt(target * (1 - target) / num_documents)
    return scores[
        descending_order[np.flatnonzero(precision_at_k >= target - margin)[-1]]
    ]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
