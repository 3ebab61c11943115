"""Language identification with interpolated Kneser-Ney character models (Chen and Goodman, 1999).

Text is tokenized into lowercase words, defined as runs of letters and marks. A model predicts each
character of a word, and the end of the word, from the preceding characters. The context resets at
word boundaries, so a task only scores each distinct word once.
"""

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    left,
    lit,
    log2,
    pmod,
    right,
    substring,
    when,
    xxhash64,
)

from plumbline.functions.vectors import from_matrix, to_matrix
from plumbline.llm.arrays import hash_multipliers, parent_indices
from plumbline.llm.batches import (
    append_batch_columns,
    map_batches,
    split_batches,
    text_digest,
    unique_column_name,
    sanitize_utf8,
    drop_flagged_rows,
)
from plumbline.llm.counting import find_count_threshold
from plumbline.llm.words import NOT_ALPHABETIC, code_points, split_words
from plumbline.operators.relational import lookup_join, union_all
from plumbline.session import materialize_and_clean_shuffle

UNDETERMINED = "und"
MAX_IN_MEMORY_NGRAMS = 1_000_000

# Roughly the number of Unicode letters. Models back off to a uniform distribution over them.
_ALPHABET_SIZE = 1 << 17
_CALIBRATION_FOLDS = 8
_MIN_CALIBRATION_TEXTS = 8
# The variance of a text's cross-entropy decreases with length, up to about this many characters.
_VARIANCE_PLATEAU_LENGTH = 1000
_SPACE = ord(" ")


class SortedLookupTable(NamedTuple):
    """A mapping from hashes to numeric values, using binary search over a sorted array."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        indices = np.minimum(self.hashes.searchsorted(keys), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == keys, self.values[indices], default)


class CharacterModel(NamedTuple):
    """Discounted n-gram probabilities (`shares`) and per-context backoff weights (`leftovers`)."""

    shares: SortedLookupTable
    leftovers: SortedLookupTable

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the negative log2 probability of each row's last code point given its context."""
        probability = np.full(len(ngrams), 1 / _ALPHABET_SIZE)
        for start in reversed(range(ngrams.shape[1])):
            probability *= self.leftovers.get(_hash_rows(ngrams[:, start:-1]), 1.0)
            probability += self.shares.get(_hash_rows(ngrams[:, start:]), 0.0)
        return -np.log2(probability)


class PartitionedModels:
    """Models too large for one task, partitioned into groups of sorted arrays that each fit.

    All non-empty contexts of a character end with the same preceding character, which serves as
    the partition key. Each group therefore has everything needed to score its n-grams, and a
    text's cost is the sum over all groups.
    """

    def __init__(self, probabilities: DataFrame, n_groups: int):
        self.names = sorted(
            lang for (lang,) in probabilities.select("lang").distinct().collect()
        )
        self._shares = probabilities
        self._n_groups = n_groups

    def text_costs(self, texts: DataFrame, order: int) -> DataFrame:
        """Return `key, n_symbols, has_letters, bits` for each distinct `text, key`.

        Makes one pass over the texts per group.
        """
        group_costs = [
            materialize_and_clean_shuffle(self._costs(texts, order, group))
            for group in range(self._n_groups)
        ]
        bits = array(*(F.sum(col("bits")[i]) for i in range(len(self.names))))
        return (
            union_all(group_costs)
            .groupBy("key", "n_symbols", "has_letters")
            .agg(bits.alias("bits"))
        )

    def _costs(self, texts: DataFrame, order: int, group: int) -> DataFrame:
        n_groups = self._n_groups
        previous_char = F.ascii(right("ngram", lit(2)))
        group_probabilities = self._shares.filter(
            (F.length("ngram") == 1) | (previous_char % n_groups == group)
        )
        models = _build_models(group_probabilities.toArrow(), order)

        def score_batch(texts: pa.Array) -> tuple:
            ngram_batch = _NgramBatch(texts, order)
            in_group = ngram_batch.ngrams[:, max(order - 2, 0)] % n_groups == group
            bits = from_matrix(ngram_batch.costs(models, in_group).T)
            return ngram_batch.n_symbols(), ngram_batch.has_letters, bits

        added_schema = "n_symbols long, has_letters boolean, bits array<double>"
        return append_batch_columns(
            texts, score_batch, added_schema, drop=["text"]
        ).dropDuplicates(["key"])


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier with one character model per language.

    `limits` maps each language to its expected cross-entropy and the tolerance above it.
    """

    order: int
    models: dict[str, CharacterModel] | PartitionedModels
    limits: dict[str, tuple[float, float]] = field(default_factory=dict)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred, score, cross_entropy, n_symbols, rejected`, using only the full `text`.

        `lang_pred` is the language with the lowest cross-entropy, in bits per symbol over the
        `n_symbols` predicted; ties are broken alphabetically. `score` is its posterior probability
        under a uniform prior. `rejected` is true if the cross-entropy exceeds the threshold
        calibrated on that language's own texts.

        A text that is null or has no letters is labelled `und`, scores 0 and is rejected. If no
        language was trained, other texts are also `und` but are not rejected. Null ids, duplicate
        rows and empty tables need no special handling. Existing columns with the five output names
        are replaced, and all others pass through.
        """
        added_schema = (
            "lang_pred string, score double, cross_entropy double, n_symbols long"
        )
        added_schema = f"{added_schema}, rejected boolean"
        if not isinstance(self.models, PartitionedModels):
            return append_batch_columns(docs, self._identified, added_schema)

        # DataFrames can't be serialized to tasks, so classify using a copy without the models.
        languages = self.models.names
        classifier = replace(self, models={})

        def classify_batch(costs: pa.Array, *text_stats: pa.Array) -> tuple:
            return classifier._judged(
                languages, to_matrix(costs).T, *map(np.asarray, text_stats)
            )

        join_key = unique_column_name(docs, "key")
        digest = text_digest()
        costs = self.models.text_costs(
            docs.select("text", digest.alias("key")), self.order
        )
        input_cols = ["bits", "n_symbols", "has_letters"]
        predictions = materialize_and_clean_shuffle(
            append_batch_columns(
                costs,
                classify_batch,
                added_schema,
                list(map(col, input_cols)),
                input_cols,
            )
        )
        keyed_docs = docs.drop(*predictions.columns[1:]).withColumn(join_key, digest)
        return lookup_join(
            keyed_docs, predictions.withColumnRenamed("key", join_key), join_key
        ).drop(join_key)

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Return the input rows that `identify` doesn't reject, unchanged."""
        return drop_flagged_rows(docs, self.identify, "rejected")

    def _identified(self, texts: pa.Array) -> tuple:
        ngram_batch = _NgramBatch(texts, self.order)
        bits = (
            ngram_batch.costs(self.models) if self.models else np.zeros((1, len(texts)))
        )
        return self._judged(
            sorted(self.models), bits, ngram_batch.n_symbols(), ngram_batch.has_letters
        )

    def _judged(
        self,
        languages: list[str],
        bits: np.ndarray,
        n_symbols: np.ndarray,
        has_letters: np.ndarray,
    ) -> tuple:
        has_prediction = has_letters & bool(languages)
        best_index = np.where(has_prediction, bits.argmin(axis=0), len(languages))

        length = np.maximum(n_symbols, 1)
        entropy = bits.min(axis=0) / length
        thresholds = [self.limits.get(lang, (np.inf, 0)) for lang in [*languages, None]]
        expected_entropy, tolerance = np.array(thresholds)[best_index].T
        exceeds_threshold = entropy > expected_entropy + tolerance * np.sqrt(
            _variance_scale(length)
        )
        return (
            pa.array([*languages, UNDETERMINED]).take(best_index),
            has_prediction / np.exp2(bits.min(axis=0) - bits).sum(axis=0),
            pa.array(entropy, mask=~has_prediction),
            n_symbols,
            exceeds_threshold | ~has_letters,
        )


def fit_language_identifier(
    docs: DataFrame,
    order: int = 4,
    max_false_rejections: float = 0.005,
    max_ngrams: int | None = None,
    max_held_ngrams: int = MAX_IN_MEMORY_NGRAMS,
) -> LanguageIdentifier:
    """Train a language identifier on the `text` of every row with a non-null `lang`.

    By default, the models keep every n-gram. Tasks load about `max_held_ngrams` at a time, so
    larger models need several passes over the texts but produce the same results.
    If `max_ngrams` is set, the models are pruned to that many of the most frequent n-grams in
    total, and the probability mass of the rest is backed off to shorter contexts.

    For calibration, an eighth of the texts are held out and scored by models trained on the rest.
    By Cantelli's inequality, at most a fraction `max_false_rejections` of similar texts exceed
    their language's threshold, whatever their distribution. A language with too few held-out texts
    uses its unigram entropy as the expected cross-entropy, so that a rare label can't cause text
    in other scripts to be accepted.
    """
    is_holdout = pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0
    labelled = docs.select(
        sanitize_utf8().alias("text"),
        col("lang").cast("string"),
        is_holdout.alias("is_spare"),
    ).dropna()

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            groups = (
                pa.table(batch)
                .group_by(["lang", "is_spare"], use_threads=False)
                .aggregate([])
            )
            for lang, holdout_flag in zip(*groups.columns):
                in_group = pc.and_(
                    pc.equal(batch["lang"], lang),
                    pc.equal(batch["is_spare"], holdout_flag),
                )
                for chunk in split_batches([batch.filter(in_group)]):
                    ngram_batch = _NgramBatch(chunk["text"], order)
                    ngrams = ngram_batch.strings()
                    keys = pa.repeat(lang, len(ngrams)), pa.repeat(
                        holdout_flag, len(ngrams)
                    )
                    yield *keys, ngrams, ngram_batch.ngram_counts()

    counts = map_batches(
        labelled, count_ngrams, "lang string, is_spare boolean, ngram string, n long"
    )
    counts = materialize_and_clean_shuffle(
        counts.groupBy("lang", "is_spare", "ngram").agg(F.sum("n").alias("n"))
    )
    is_final_flags = when(col("is_spare"), lit([True])).otherwise(lit([True, False]))
    probabilities = materialize_and_clean_shuffle(
        _compute_discounted_probabilities(
            counts.withColumn("is_final", explode(is_final_flags)), order
        )
    )
    is_final = col("is_final")
    if max_ngrams is not None:
        # The calibration models' counts never exceed the final models', so one cutoff bounds both.
        min_count = find_count_threshold(
            probabilities.filter(is_final), "n", max_ngrams
        )
        probabilities = probabilities.filter(col("n") >= min_count)

    def load_models(df: DataFrame) -> dict[str, CharacterModel] | PartitionedModels:
        df = df.select("lang", "ngram", "share")
        n_groups = math.ceil(df.count() / max_held_ngrams)
        return (
            PartitionedModels(df, n_groups)
            if n_groups > 1
            else _build_models(df.toArrow(), order)
        )

    calibration_identifier = LanguageIdentifier(
        order, load_models(probabilities.filter(~is_final))
    )
    thresholds = _calibrate_thresholds(
        calibration_identifier.identify(labelled.filter("is_spare")),
        max_false_rejections,
    )
    final_probabilities = probabilities.filter(is_final)
    fallbacks = _fallback_thresholds(final_probabilities, max_false_rejections)
    return LanguageIdentifier(
        order, load_models(final_probabilities), fallbacks | thresholds
    )


class _NgramBatch:
    """The distinct character `ngrams` in a batch of texts, with indices mapping them to texts."""

    def __init__(self, texts: pa.Array, order: int):
        words = split_words(texts, NOT_ALPHABETIC)
        vocabulary, self._word_numbers = words.numbered()
        self._n_texts = len(texts)
        self._n_words = len(vocabulary)
        self._text_of = parent_indices(words.counts)

        padded = pc.binary_join_element_wise(
            " " * (order - 1), pc.utf8_lower(vocabulary), " ", ""
        )
        codes, offsets = code_points(padded)
        code_counts = np.bincount(codes)
        is_letter, is_mark = np.zeros((2, len(code_counts)), bool)
        for code in np.flatnonzero(code_counts):
            category = unicodedata.category(chr(code))[0]
            is_letter[code], is_mark[code] = category == "L", category == "M"
        in_word = (is_letter | is_mark)[codes]
        word_indices = parent_indices(np.diff(offsets))
        n_letters = np.bincount(word_indices, is_letter[codes], self._n_words)
        self.has_letters = self._per_text(n_letters) > 0

        codes = np.where(in_word, codes, np.uint32(_SPACE))
        target_positions = np.flatnonzero(in_word | np.roll(in_word, 1))
        columns = [codes[target_positions - lag] for lag in reversed(range(order))]
        hashes = sum(
            column * multiplier
            for column, multiplier in zip(columns, hash_multipliers(order))
        )
        encoded = pa.array(hashes).dictionary_encode()
        self._word_of = word_indices[target_positions]
        self._ngram_numbers = encoded.indices.to_numpy()
        representative_indices = np.zeros(len(encoded.dictionary), np.int64)
        representative_indices[self._ngram_numbers] = np.arange(len(target_positions))
        self.ngrams = np.stack(
            [column[representative_indices] for column in columns], axis=1
        )

    def ngram_counts(self) -> np.ndarray:
        word_counts = np.bincount(self._word_numbers, minlength=self._n_words)[
            self._word_of
        ]
        return np.bincount(self._ngram_numbers, word_counts, len(self.ngrams)).astype(
            np.int64
        )

    def strings(self) -> pa.Array:
        return pa.array(
            self.ngrams.view(f"<U{self.ngrams.shape[1]}").ravel(), pa.string()
        )

    def n_symbols(self) -> np.ndarray:
        return self._text_totals(np.ones(len(self.ngrams))).astype(np.int64)

    def costs(
        self, models: dict, selection: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return the total bits of the selected n-grams, per model (sorted by name) and text."""
        bits, totals = np.zeros(len(self.ngrams)), []
        for lang in sorted(models):
            bits[selection] = models[lang].bits(self.ngrams[selection])
            totals.append(self._text_totals(bits))
        return np.array(totals, float)

    def _text_totals(self, per_ngram: np.ndarray) -> np.ndarray:
        per_word = np.bincount(
            self._word_of, per_ngram.take(self._ngram_numbers), self._n_words
        )
        return self._per_text(per_word)

    def _per_text(self, per_word: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._text_of, per_word.take(self._word_numbers), self._n_texts
        )


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    """Hash each row of code points. Trailing zeros don't affect the hash."""
    return rows.astype(np.uint64) @ hash_multipliers(rows.shape[1])


def _variance_scale(n_symbols):
    """Return the cross-entropy variance factor for a text length, given as an array or Column."""
    return 1 / n_symbols + 1 / _VARIANCE_PLATEAU_LENGTH


def _compute_discounted_probabilities(counts: DataFrame, order: int) -> DataFrame:
    """Return `lang, is_final, ngram, n, share` for n-grams of every length.

    `share` is the discounted probability. Highest-order n-grams use occurrence counts, and lower
    orders use continuation counts (the number of distinct preceding characters).
    """
    model_keys = ["lang", "is_final"]
    highest_order = counts.groupBy(*model_keys, "ngram").agg(F.sum("n").alias("n"))
    suffixes = array(*(substring("ngram", start, order) for start in range(1, order)))
    lower_orders = (
        counts.select(
            *model_keys, explode(suffixes.cast("array<string>")).alias("ending")
        )
        .distinct()
        .groupBy(*model_keys, substring("ending", 2, order).alias("ngram"))
        .agg(count("*").alias("n"))
    )
    ngrams = highest_order.unionByName(lower_orders).withColumn(
        "length", F.length("ngram")
    )

    n_singletons = count_if(col("n") == 1)
    n_doubletons = count_if(col("n") == 2)
    discount = ((n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2)).alias(
        "discount"
    )
    context_window = Window.partitionBy(*model_keys, left("ngram", col("length") - 1))
    probability = (col("n") - col("discount")) / F.sum("n").over(context_window)
    with_discount = ngrams.join(
        ngrams.groupBy(*model_keys, "length").agg(discount), [*model_keys, "length"]
    )
    return with_discount.select(*model_keys, "ngram", "n", probability.alias("share"))


def _build_models(probabilities: pa.Table, order: int) -> dict[str, CharacterModel]:
    models = {}
    for lang in pc.unique(probabilities["lang"]):
        lang_table = probabilities.filter(
            pc.equal(probabilities["lang"], lang)
        ).sort_by("ngram")
        ngrams = (
            np.array(lang_table["ngram"].to_pylist(), f"<U{order}")
            .view("<u4")
            .reshape(-1, order)
        )
        hashes = _hash_rows(ngrams)
        ngram_probabilities = lang_table["share"].to_numpy()
        sort_indices = np.argsort(hashes)
        ngrams[np.arange(len(ngrams)), np.count_nonzero(ngrams, axis=1) - 1] = 0
        context_hashes, context_indices = np.unique(
            _hash_rows(ngrams), return_inverse=True
        )
        models[lang.as_py()] = CharacterModel(
            SortedLookupTable(hashes[sort_indices], ngram_probabilities[sort_indices]),
            SortedLookupTable(
                context_hashes, 1 - np.bincount(context_indices, ngram_probabilities)
            ),
        )
    return models


def _calibrate_thresholds(
    predictions: DataFrame, max_false_rejections: float
) -> dict[str, tuple[float, float]]:
    """Return each language's mean cross-entropy and its tolerance at a variance scale of 1."""
    correct_predictions = predictions.filter(
        (col("lang_pred") == col("lang")) & ~col("rejected")
    )
    entropy = col("cross_entropy")
    weight = 1 / _variance_scale(col("n_symbols"))
    moments = correct_predictions.groupBy("lang").agg(
        count(entropy),
        F.sum(weight),
        F.sum(weight * entropy),
        F.sum(weight * entropy**2),
    )
    thresholds = {}
    for (
        lang,
        n_texts,
        total_weight,
        weighted_sum,
        weighted_sum_squares,
    ) in moments.collect():
        if n_texts >= _MIN_CALIBRATION_TEXTS:
            mean = weighted_sum / total_weight
            # Floor the variance at 1 (a bit per symbol), or similar texts would leave no tolerance.
            variance = max(
                (weighted_sum_squares - mean * weighted_sum) / (n_texts - 1), 1.0
            )
            thresholds[lang] = mean, _rejection_tolerance(
                variance, max_false_rejections
            )
    return thresholds


def _fallback_thresholds(
    probabilities: DataFrame, max_false_rejections: float
) -> dict[str, tuple]:
    """Return thresholds based on each language's unigram entropy, without using held-out texts."""
    probability = col("share")
    tolerance = _rejection_tolerance(1.0, max_false_rejections)
    unseen_mass = 1 - F.sum(probability)
    entropy = F.sum(-probability * log2(probability)) - unseen_mass * log2(
        unseen_mass / _ALPHABET_SIZE
    )
    unigram_entropies = (
        probabilities.filter(F.length("ngram") == 1).groupBy("lang").agg(entropy)
    )
    return {lang: (bits, tolerance) for lang, bits in unigram_entropies.collect()}


def _rejection_tolerance(variance: float, max_false_rejections: float) -> float:
    return math.sqrt(variance * (1 / max_false_rejections - 1))
