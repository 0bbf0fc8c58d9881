"""Language identification that models a document as a mixture of languages (based on Lui, Lau and Baldwin, 2014)."""

from __future__ import annotations

import math
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlens.llm.words import (
    BATCH_BYTES,
    TokenizedTexts,
    split_batches_by_bytes,
    slice_by_bytes,
    limit_arrow_batches,
    sanitize_utf8,
)

UNDETERMINED_LANGUAGE = "und"

_MAX_NGRAM_ORDER = 4
# The first slots are reserved for unigrams, so that an unseen alphabet can be detected.
_LETTER_SLOTS, _HASH_BITS = 1 << 16, 17
_NUM_SLOTS = _LETTER_SLOTS + (1 << _HASH_BITS)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Interpolation weight of the background n-gram distribution, which is averaged over all languages.
_SMOOTHING_WEIGHT = 0.01
# Floor on a word's relative likelihood, which limits how much a single word can penalize a language.
_MIN_LIKELIHOOD = 1e-4
# A longer run of letters, as in scripts without spaces, counts as several words.
_LETTERS_PER_WORD = 8
_TOLERANCE = 1e-4
# N-grams take about 200 times the memory of their words, so the vocabulary is processed in chunks of this size.
_NGRAM_BATCH_BYTES = 32 << 10
# A task flushes its counts once it has buffered this many languages, at 1.6 MB each.
_LANGUAGE_BATCH_SIZE = 32

_PREDICTION_TYPE = pa.struct(
    [
        ("lang", pa.string()),
        ("score", pa.float64()),
        ("proportions", pa.map_(pa.string(), pa.float64())),
    ]
)


@dataclass(frozen=True)
class LanguageProfiles:
    """Hashed character n-gram profiles for a set of languages.

    `slots` holds the n-gram slots observed in each language, and `gains` their log-likelihood ratios against a language
    that has only the smoothing probability for them. `seen` marks the slots observed in any language.
    """

    languages: list[str]
    slots: list[np.ndarray]
    gains: list[np.ndarray]
    seen: np.ndarray

    def predict(self, texts: pa.Array, penalty: float) -> list[tuple]:
        tokens = TokenizedTexts.split(texts, lowercase=True)
        likelihoods, letter_counts, seen_counts = self._word_likelihoods(
            tokens.vocabulary
        )
        word_weights = np.where(
            letter_counts > 0, np.maximum(letter_counts / _LETTERS_PER_WORD, 1), 0
        )
        seen_weights = word_weights * seen_counts / np.maximum(letter_counts, 1)
        text_idx, word_idx, counts = tokens.tally(tokens.codes)

        predictions = []
        for start, end in pairwise(
            np.searchsorted(text_idx, np.arange(len(texts) + 1)).tolist()
        ):
            doc_words = word_idx[start:end]
            term_freqs = counts[start:end]
            doc_length = term_freqs @ word_weights[doc_words]
            weights = term_freqs * seen_weights[doc_words]
            if not doc_length or not self.languages:
                predictions.append((UNDETERMINED_LANGUAGE, 0.0, []))
            elif not weights.any():
                predictions.append((self.languages[0], 0.0, []))
            else:
                selected, proportions, confidence = _select_languages(
                    likelihoods.take(doc_words, axis=0), weights, penalty
                )
                mixture = [
                    (self.languages[lang_idx], share)
                    for lang_idx, share in zip(selected, proportions.tolist())
                ]
                mixture.sort(key=lambda entry: (-entry[1], entry[0]))
                predictions.append(
                    (
                        mixture[0][0],
                        min(
                            1.0, mixture[0][1] * confidence * weights.sum() / doc_length
                        ),
                        mixture,
                    )
                )
        return predictions

    def _word_likelihoods(
        self, vocabulary: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's likelihoods relative to its best language, its letter count and its seen-letter count."""
        log_scores = np.zeros((len(vocabulary), len(self.languages)))
        (letter_counts, seen_counts), dense_gains = np.zeros(
            (2, len(vocabulary))
        ), np.zeros(_NUM_SLOTS, np.float32)
        for chunk in slice_by_bytes(vocabulary, _NGRAM_BATCH_BYTES):
            (word_idx, slots), size = (
                _extract_ngrams(vocabulary[chunk]),
                chunk.stop - chunk.start,
            )
            for lang_idx, (lang_slots, gains) in enumerate(zip(self.slots, self.gains)):
                dense_gains[lang_slots] = gains
                # Average over the n-gram orders, since each order covers the whole word.
                log_scores[chunk, lang_idx] = (
                    np.bincount(word_idx, dense_gains.take(slots), size)
                    / _MAX_NGRAM_ORDER
                )
                dense_gains[lang_slots] = 0
            word_idx, slots = (
                word_idx[slots < _LETTER_SLOTS],
                slots[slots < _LETTER_SLOTS],
            )
            letter_counts[chunk], seen_counts[chunk] = (
                np.bincount(word_idx, weights, size)
                for weights in (None, self.seen[slots])
            )
        likelihoods = np.exp(
            log_scores - log_scores.max(axis=1, keepdims=True, initial=-np.inf)
        )
        return np.maximum(likelihoods, _MIN_LIKELIHOOD), letter_counts, seen_counts


def fit_language_profiles(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang"
) -> LanguageProfiles:
    """Fit a character 1- to 4-gram profile for each language in `docs`, using all rows and any number of languages.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time. Empty input produces
    a result with no languages. A profile takes 8 bytes per observed n-gram slot, up to 1.6 MB.
    """
    limit_arrow_batches(docs.sparkSession)
    labelled = (
        docs.select(sanitize_utf8(text_col), lang_col)
        .toDF("text", "lang")
        .filter("lang IS NOT NULL")
    )
    ngrams = (
        labelled.mapInArrow(_count_ngrams, "lang string, slot long, count double")
        .groupBy("lang", "slot")
        .agg(F.sum("count").alias("count"))
        .toArrow()
        .sort_by([("lang", "ascending"), ("slot", "ascending")])
    )
    encoded_langs = ngrams["lang"].combine_chunks().dictionary_encode()
    lang_idx = encoded_langs.indices.to_numpy()
    slot = ngrams["slot"].to_numpy()
    count = ngrams["count"].to_numpy()
    prob = count / np.bincount(lang_idx, count)[lang_idx]
    background = (
        _SMOOTHING_WEIGHT
        * np.bincount(slot, prob, _NUM_SLOTS)
        / max(len(encoded_langs.dictionary), 1)
    )
    gain = np.log1p((1 - _SMOOTHING_WEIGHT) * prob / background[slot])
    offsets = np.flatnonzero(np.diff(lang_idx, prepend=-1))
    slots, gains = (
        np.split(values, offsets)[1:]
        for values in (slot.astype(np.int32), gain.astype(np.float32))
    )
    return LanguageProfiles(
        encoded_langs.dictionary.to_pylist(), slots, gains, background > 0
    )


def identify_language(
    profiles: LanguageProfiles, text: Column | str = "text", penalty: float = 8.0
) -> Column:
    """Return a struct column of `lang`, `score` and the `proportions` of all languages detected in the full text.

    Proportions are fitted by expectation-maximisation over the words. Another language is added only if it raises the
    log-likelihood by `penalty` plus half the log of the word count. `lang` is the language with the largest proportion,
    with ties broken by name. `score`, from 0 to 1, is the product of that proportion, the confidence that no unselected
    language fits better, and the fraction of the text written in letters seen during training.

    The result is `und` with score 0 if the text is null or has no letters, or if `profiles` has no languages. A text
    written entirely in unseen letters gets the first language with score 0.
    """
    batch_bytes = BATCH_BYTES * 16 // max(len(profiles.languages), 16)

    @F.arrow_udf("lang string, score double, proportions map<string, double>")
    def predict(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_bytes(
            [pa.record_batch({"text": texts})], batch_bytes
        )
        return pa.array(
            [
                row
                for batch in batches
                for row in profiles.predict(batch["text"], penalty)
            ],
            _PREDICTION_TYPE,
        )

    return predict(sanitize_utf8(text))


def _extract_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and slot of every n-gram. Characters other than letters and marks are word boundaries."""
    joined = " ".join(
        ["", *vocabulary.to_numpy(zero_copy_only=False), " " * _MAX_NGRAM_ORDER]
    )
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    categories = np.zeros(code_points.max() + 1, "S1")
    unique_points = np.flatnonzero(np.bincount(code_points))
    categories[unique_points] = [
        unicodedata.category(chr(code_point)) for code_point in unique_points
    ]
    is_letter = (categories == b"L")[code_points]
    is_word_char = np.isin(categories, [b"L", b"M"])[code_points]
    symbols = np.where(is_word_char, code_points, 0).astype(np.uint64)

    # An n-gram belongs to the word it starts in, or to the next word if it starts at the separator.
    char_to_word = np.repeat(
        np.arange(len(vocabulary)), pc.utf8_length(vocabulary).to_numpy() + 1
    )
    size = len(char_to_word)
    word_idx = [char_to_word[is_letter[:size]]]
    slots = [symbols[is_letter] % _LETTER_SLOTS]
    hashes = (symbols[:size] + 1) * _HASH_MULTIPLIER
    for last_offset in range(1, _MAX_NGRAM_ORDER):
        hashes = (
            hashes + symbols[last_offset : last_offset + size] + 1
        ) * _HASH_MULTIPLIER
        inner_masks = [
            is_word_char[offset : offset + size] for offset in range(1, last_offset)
        ]
        is_valid = (
            np.logical_and.reduce(inner_masks)
            if inner_masks
            else is_word_char[:size] | is_word_char[1 : size + 1]
        )
        word_idx.append(char_to_word[is_valid])
        slots.append((hashes[is_valid] >> np.uint64(64 - _HASH_BITS)) + _LETTER_SLOTS)
    return np.concatenate(word_idx), np.concatenate(slots).astype(np.int64)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_lang = defaultdict(lambda: np.zeros(_NUM_SLOTS))

    def flush() -> Iterator[pa.RecordBatch]:
        while counts_by_lang:
            language, counts = counts_by_lang.popitem()
            slots = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(slots)),
                    "slot": slots,
                    "count": counts[slots],
                }
            )

    for batch in batches:
        for language in batch["lang"].unique():
            for lang_batch in split_batches_by_bytes(
                [batch.filter(pc.equal(batch["lang"], language))]
            ):
                tokens = TokenizedTexts.split(lang_batch["text"], lowercase=True)
                word_counts = tokens.totals().astype(np.float64)
                for chunk in slice_by_bytes(tokens.vocabulary, _NGRAM_BATCH_BYTES):
                    word_idx, slots = _extract_ngrams(tokens.vocabulary[chunk])
                    np.add.at(
                        counts_by_lang[language.as_py()],
                        slots,
                        word_counts[chunk][word_idx],
                    )
            if len(counts_by_lang) >= _LANGUAGE_BATCH_SIZE:
                yield from flush()
    yield from flush()


def _select_languages(
    likelihoods: np.ndarray, weights: np.ndarray, penalty: float
) -> tuple[list, np.ndarray, float]:
    """Select languages greedily. Return their indices, their proportions and the confidence in the dominant one."""
    log_likelihoods = np.log(likelihoods)
    total_weight = weights.sum()
    monolingual_scores = weights @ log_likelihoods
    selected = [monolingual_scores.argmax()]
    proportions = np.ones(1)
    min_improvement = penalty + 0.5 * math.log(max(total_weight, 1))
    while True:
        log_mixture = np.log(likelihoods[:, selected] @ proportions)
        best_score = weights @ log_mixture + min_improvement
        best_model = None
        # At best, a language takes every word that it explains better. This bound prunes most without running EM.
        upper_bounds = weights @ np.maximum(log_likelihoods, log_mixture[:, None])
        for lang_idx in np.argsort(-upper_bounds, kind="stable"):
            if upper_bounds[lang_idx] <= best_score:
                break
            if lang_idx not in selected:
                initial = np.append(0.9 * proportions, 0.1)
                fitted, score = _fit_proportions(
                    likelihoods[:, [*selected, lang_idx]], weights, initial
                )
                if score > best_score:
                    best_score = score
                    best_model = ([*selected, lang_idx], fitted)
        if best_model is None:
            break
        selected, proportions = best_model

    # Score the unselected languages on the words attributed to the dominant language.
    dominant = selected[proportions.argmax()]
    scores = (
        weights * proportions.max() * np.exp(log_likelihoods[:, dominant] - log_mixture)
    ) @ log_likelihoods
    log_ratios = np.delete(scores, selected) - scores[dominant]
    return selected, proportions, math.exp(-np.logaddexp.reduce(log_ratios, initial=0))


def _fit_proportions(
    likelihoods: np.ndarray, weights: np.ndarray, proportions: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit mixture proportions by expectation-maximisation, and return them with the log-likelihood."""
    normalized_weights = weights / weights.sum()
    while True:
        mixture = likelihoods @ proportions
        updated = proportions * ((normalized_weights / mixture) @ likelihoods)
        if np.abs(updated - proportions).max() < _TOLERANCE:
            return updated, weights @ np.log(mixture)
        proportions = updated
