"""Language identification with error-correcting output codes.

Each language is assigned a binary codeword. For each bit, a binary classifier over hashed character n-grams separates
the languages with that bit set from the rest. The predicted language is the one whose codeword is nearest to the
classifiers' margins, which tolerates a few misclassified bits. Decoding is loss-weighted (Escalera, Pujol and Radeva,
2010): for each language, a bit is weighted by its accuracy on that language's training examples.

Model size depends only on the number of languages. Inference reads the full text and needs no shuffle.
"""

from __future__ import annotations

import math
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordcast.llm.frames import passthrough_struct, save
from wordcast.operators.ordering import top_k
from wordcast.sources.tables import spread

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_ADDED_COLUMNS = {
    "lang_pred": "string",
    "score": "double",
    "ambiguous": "boolean",
    "rejected": "boolean",
}
_MAX_GRAM_LENGTH = 4
_FEATURE_BITS = 18
_NUM_FEATURES = 1 << _FEATURE_BITS
_CHARS_PER_BATCH = 1 << 16
# 2^32 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE_CODE_POINT = ord(" ")
# Approximate margin of a long monolingual text. Shrinkage halves it for a text with `_SHRINKAGE_GRAMS` n-grams.
_TYPICAL_MARGIN = 3.0
_SHRINKAGE_GRAMS = 20
_MAX_MARGIN = 30.0
_EXHAUSTIVE_CODE_LANGUAGES = 6
_RANDOM_CODE_TRIALS = 200


class LanguageModel(NamedTuple):
    languages: list[str]
    code: np.ndarray  # languages x bits, each 1 or -1
    weights: np.ndarray  # features x bits
    reliability: np.ndarray  # languages x bits, each row sums to 1
    alphabet: np.ndarray  # maps each code point to its normalized form


def fit_languages(
    labelled_df: DataFrame, examples_per_language: int = 5000
) -> LanguageModel:
    """Train on (text, lang) rows, hash-sampling at most `examples_per_language` distinct texts per language.

    Rows with a null language or no letters are ignored, and texts are deduplicated. If no rows remain, the model has
    no languages.
    """
    examples = save(_sample_examples(labelled_df, examples_per_language))
    languages = sorted(
        row.lang for row in examples.df.select("lang").distinct().collect()
    )
    code = build_codewords(len(languages))
    model = LanguageModel(
        languages,
        code,
        np.zeros((_NUM_FEATURES, 0), np.float32),
        np.ones(code.shape),
        _build_alphabet(),
    )
    if code.size:
        label = F.array_position(F.lit(languages), F.col("lang")) - 1
        train_df = spread(examples.df).select(label.alias("label"), "text")
        model = model._replace(
            weights=_fit_bit_classifiers(_count_grams(train_df, model), code)
        )
        model = model._replace(reliability=_estimate_bit_reliability(train_df, model))
    examples.discard()
    return model


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.1
) -> DataFrame:
    """Add the predicted language `lang_pred` and its `score` from 0 to 1, based only on the `text` column.

    A text is `ambiguous` if its top two scores differ by less than `min_score_gap`; ties are broken by language name.
    It is `rejected` if it is ambiguous or has no letters. Null texts and texts without letters get `und` with score 0,
    as do all texts if the model has no languages.

    Returns one row per input row, including duplicates. Other columns pass through unless their names collide with an
    added column. Texts are never truncated, and empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf(", ".join(f"{name} {dtype}" for name, dtype in _ADDED_COLUMNS.items()))
    def classify(texts: pa.Array) -> pa.Array:
        return _classify(texts, LanguageModel(*broadcast_model.value), min_score_gap)

    # Mark the UDF as nondeterministic, or a filter on the result makes Spark evaluate it twice per row.
    prediction = classify.asNondeterministic()(F.make_valid_utf8("text"))
    return docs.select(
        passthrough_struct(docs, _ADDED_COLUMNS), prediction.alias("found")
    ).select("row.*", "found.*")


def build_codewords(num_languages: int) -> np.ndarray:
    """Build an exhaustive code for a few languages, or else the best separated of several random balanced codes."""
    if num_languages <= _EXHAUSTIVE_CODE_LANGUAGES:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        return (splits >> np.arange(num_languages)[:, None] & 1) * 2 - 1
    rng = np.random.default_rng(0)
    balanced_code = np.tile(
        np.arange(num_languages)[:, None] % 2 * 2 - 1,
        math.ceil(10 * math.log2(num_languages)),
    )
    codes = (rng.permuted(balanced_code, axis=0) for _ in range(_RANDOM_CODE_TRIALS))
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max()
    )


def decode(
    margins: np.ndarray, code: np.ndarray, reliability: np.ndarray
) -> np.ndarray:
    """Score every language for each row of margins, as the normalized inverse of its weighted exponential loss."""
    losses = (
        np.exp(-margins) @ (reliability * (code > 0)).T
        + np.exp(margins) @ (reliability * (code < 0)).T
    )
    inverse_losses = 1 / np.maximum(losses, math.exp(-_MAX_MARGIN))
    return inverse_losses / inverse_losses.sum(axis=1, keepdims=True)


def _sample_examples(labelled_df: DataFrame, limit: int) -> DataFrame:
    """Sample up to `limit` distinct texts per language, prefiltering by hash to about twice that to limit shuffle."""
    valid_df = labelled_df.where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).select("lang", "text")
    lang_counts = (
        valid_df.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    fractions = F.create_map(
        *(
            F.lit(value)
            for lang, count in lang_counts
            for value in (lang, 2 * limit / count)
        )
    )
    uniform_hash = F.xxhash64("text") / 2.0**64 + 0.5
    return top_k(
        valid_df.where(
            uniform_hash <= fractions.cast("map<string,double>")[F.col("lang")]
        )
        .select("lang", F.make_valid_utf8("text").alias("text"))
        .distinct(),
        ["lang"],
        [uniform_hash, "text"],
        limit,
    )


def _build_alphabet() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and marks, and maps everything else to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    normalized = (
        (
            ord(char.lower()[0])
            if unicodedata.category(char)[0] in "LM"
            else _SPACE_CODE_POINT
        )
        for char in characters
    )
    return np.fromiter(normalized, np.uint32)


def _grams(text: str, alphabet: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the hashed feature indices of a text's character n-grams, in batches of bounded size."""
    chars = alphabet[np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)]
    non_space = chars != _SPACE_CODE_POINT
    chars = chars[np.concatenate([[True], non_space[1:] | non_space[:-1]])]
    for start in range(0, len(chars), _CHARS_PER_BATCH):
        hashes = [chars[start : start + _CHARS_PER_BATCH] * _HASH_MULTIPLIER]
        for offset in range(start + 1, start + _MAX_GRAM_LENGTH):
            next_chars = chars[offset : offset + _CHARS_PER_BATCH]
            hashes.append(
                (hashes[-1][: len(next_chars)] + next_chars) * _HASH_MULTIPLIER
            )
        yield np.concatenate(hashes) >> np.uint32(32 - _FEATURE_BITS)


def _count_grams(examples: DataFrame, model: LanguageModel) -> np.ndarray:
    """Return n-gram counts as a languages x features matrix. Tasks pre-aggregate their counts before the shuffle."""
    broadcast_alphabet = examples.sparkSession.sparkContext.broadcast(model.alphabet)

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts_by_label = defaultdict(list)
            for label, text in zip(batch["label"].to_pylist(), batch["text"]):
                texts_by_label[label].append(text)
            for label, texts in texts_by_label.items():
                counts = np.zeros(_NUM_FEATURES, np.int64)
                for text in texts:
                    for features in _grams(text.as_py(), broadcast_alphabet.value):
                        np.add.at(counts, features, 1)
                nonzero = np.flatnonzero(counts)
                yield pa.record_batch(
                    {"cell": label * _NUM_FEATURES + nonzero, "count": counts[nonzero]}
                )

    cell_counts = (
        examples.mapInArrow(count_features, "cell long, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    count_matrix = np.zeros((len(model.languages), _NUM_FEATURES), np.float32)
    count_matrix.flat[cell_counts[0].to_numpy()] = cell_counts[1].to_numpy()
    return count_matrix


def _fit_bit_classifiers(counts: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Fit a linear classifier per bit, weighting each n-gram by the log ratio of its top frequency in each class.

    The decision threshold is the midpoint between the closest languages of the two classes.
    """
    totals = counts.sum(axis=1, keepdims=True)
    frequencies = counts / totals
    smoothing = 1 / totals.mean()
    weights = np.empty((_NUM_FEATURES, code.shape[1]), np.float32)
    for bit, has_bit in enumerate(code.T > 0):
        log_ratios = np.log(frequencies[has_bit].max(axis=0) + smoothing) - np.log(
            frequencies[~has_bit].max(axis=0) + smoothing
        )
        means = frequencies @ log_ratios
        threshold = (means[has_bit].min() + means[~has_bit].max()) / 2
        weights[:, bit] = (
            (log_ratios - threshold)
            * _TYPICAL_MARGIN
            / (np.abs(means - threshold).mean() or 1.0)
        )
    return weights


def _compute_margins(
    texts: pa.Array, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the margins as a texts x bits matrix, and a mask of the texts that contain a letter."""
    margins = np.zeros((len(texts), model.code.shape[1]))
    has_letters = np.zeros(len(texts), bool)
    for row, value in enumerate(texts):
        text = value.as_py() or ""
        gram_count = _SHRINKAGE_GRAMS
        has_letters[row] = any(map(str.isalpha, text))
        for features in _grams(text, model.alphabet):
            margins[row] += np.einsum("gb->b", model.weights.take(features, axis=0))
            gram_count += len(features)
        margins[row] /= gram_count
    return margins.clip(-_MAX_MARGIN, _MAX_MARGIN), has_letters


def _estimate_bit_reliability(examples: DataFrame, model: LanguageModel) -> np.ndarray:
    """Estimate each bit's accuracy on each language's examples, normalized to sum to 1 per language."""
    broadcast_model = examples.sparkSession.sparkContext.broadcast(tuple(model))

    def count_correct_bits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_model = LanguageModel(*broadcast_model.value)
        correct = np.zeros(local_model.code.shape, np.int64)
        for batch in batches:
            labels = batch["label"].to_numpy()
            np.add.at(
                correct,
                labels,
                _compute_margins(batch["text"], local_model)[0]
                * local_model.code[labels]
                > 0,
            )
        yield pa.record_batch(
            {"cell": np.arange(correct.size), "count": correct.ravel()}
        )

    cell_counts = (
        examples.mapInArrow(count_correct_bits, "cell long, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    smoothed = np.ones(model.code.shape)
    smoothed.flat[cell_counts[0].to_numpy()] += cell_counts[1].to_numpy()
    return smoothed / smoothed.sum(axis=1, keepdims=True)


def _classify(texts: pa.Array, model: LanguageModel, min_score_gap: float) -> pa.Array:
    margins, has_letters = _compute_margins(texts, model)
    labels = np.array([UNDETERMINED, UNDETERMINED, *model.languages], object)
    # Pad with two zero columns so that the top two scores exist even when fewer than two languages are scored.
    scores = np.zeros((len(texts), len(labels)))
    scores[has_letters, 2:] = decode(
        margins[has_letters], model.code, model.reliability
    )
    second_best, best = np.sort(scores, axis=1)[:, -2:].T
    ambiguous = (best > 0) & (best - second_best < min_score_gap)
    columns = [
        pa.array(labels[scores.argmax(axis=1)], pa.string()),
        best,
        ambiguous,
        ambiguous | ~has_letters,
    ]
    return pa.StructArray.from_arrays(columns, list(_ADDED_COLUMNS))
