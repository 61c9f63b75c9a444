"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word is scored by the mean over its longest known n-grams, backing off to shorter
ones only when no longer one is known. The language with the highest mean word score is predicted.

The most frequent features are broadcast. If not all features fit, the remaining words are scored
by joining to the full feature table, so the broadcast size affects performance but not results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    element_at,
    exp,
    explode,
    first,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    map_from_arrays,
    map_from_entries,
    max_by,
    size,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from transfer_atlas.llm.arrays import (
    code_points,
    expand_ranges,
    find_sorted,
    to_list_array,
    mix64,
    offsets_to_segment_ids,
    to_struct_array,
    run_offsets,
    utf8_bytes,
)
from transfer_atlas.llm.batches import map_text_chunks, text_chunks
from transfer_atlas.llm.expressions import let, sanitised_text
from transfer_atlas.llm.words import LETTERS, Words, normalise_text, hashes, split_words
from transfer_atlas.operators.skew import join_lookup, salted_join
from transfer_atlas.runtime import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 5
MAX_ENTRIES = 2_000_000

_WORD_LEVEL_ORDER = 0
_UNSEEN_COUNT = 0.5


@dataclass(frozen=True)
class FeatureFrequencies:
    """Sparse per-language gains for the features of one order, indexed by sorted ``hashes``.

    Feature ``f`` has entries ``bounds[f]`` to ``bounds[f + 1]``, one per language it occurs in.
    An entry's gain is its log frequency minus the log frequency assigned to unseen features.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    def mean_gains(
        self, word_idx: np.ndarray, features: np.ndarray, shape: tuple
    ) -> np.ndarray:
        """Return the mean gain of known features per word and language; NaN if a word has none."""
        feature_idx = find_sorted(self.hashes, features)
        word_idx = word_idx[feature_idx >= 0]
        feature_idx = feature_idx[feature_idx >= 0]
        match_idx, entry_idx = expand_ranges(
            self.bounds[feature_idx], self.bounds[feature_idx + 1]
        )
        flat_idx = word_idx[match_idx] * shape[1] + self.languages[entry_idx]
        totals = np.bincount(
            flat_idx, self.gains[entry_idx], shape[0] * shape[1]
        ).reshape(shape)
        n_known = np.bincount(word_idx, minlength=shape[0])
        return totals / np.where(n_known > 0, n_known, np.nan)[:, None]


@dataclass(frozen=True)
class LanguageModel:
    """Feature frequencies for ``languages``, which are sorted by training data size, descending.

    ``orders`` holds the frequencies of words, 1-grams, 2-grams and so on. It includes a feature for
    all of that feature's languages or for none. If any feature is omitted, ``table`` contains every
    ``order`` and ``feature``, with ``gains`` keyed by language index.
    """

    languages: list[str]
    orders: list[FeatureFrequencies]
    table: DataFrame | None = None


def _hash_ngrams(words: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of every n-gram, padding words with a space on each side."""
    padded = pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
    char_codes = code_points(utf8_bytes(padded)[0])
    word_idx = np.repeat(np.arange(len(words)), pc.utf8_length(padded).to_numpy())
    end_word_idx = word_idx[length - 1 :]
    starts = np.flatnonzero(word_idx[: len(end_word_idx)] == end_word_idx)
    ngram_hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        ngram_hashes = mix64(ngram_hashes ^ char_codes[starts + offset])
    return word_idx[starts], ngram_hashes


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in text_chunks(texts):
                words = split_words(normalise_text(texts[chunk]), LETTERS)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(words.vocabulary)),
                        "word": words.vocabulary.cast(texts.type),
                        "count": np.bincount(words.ids),
                    }
                )


def _count_features(
    max_ngram_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch["word"]
        languages = batch["lang"].dictionary_encode()
        for order in range(max_ngram_length + 1):
            word_idx, features = (
                _hash_ngrams(words, order)
                if order
                else (np.arange(len(words)), hashes(words))
            )
            columns = [
                languages.take(word_idx),
                features.view(np.int64),
                batch["count"].take(word_idx),
            ]
            counts = (
                pa.table(columns, ["lang", "feature", "count"])
                .group_by(["lang", "feature"], use_threads=False)
                .aggregate([("count", "sum")])
            )
            yield from pa.table(
                {
                    "lang": counts["lang"].cast(batch["lang"].type),
                    "order": np.full(len(counts), order, np.int32),
                    "feature": counts["feature"],
                    "count": counts["count_sum"],
                }
            ).to_batches()


def _count_thresholds(features: DataFrame, entries_per_order: int) -> DataFrame:
    """Compute the minimum feature count that keeps each order within ``entries_per_order``.

    Returns the threshold as ``least``, and ``all_fit`` if no feature is excluded. The window is
    small: it has one row per distinct count, at most about sqrt(2n) rows for n occurrences.
    """
    histogram = features.groupBy("order", "count").agg(
        F.sum(size("entries")).alias("n")
    )
    cumulative_entries = F.sum("n").over(
        Window.partitionBy("order").orderBy(desc("count"))
    )
    return (
        histogram.withColumn("fits", cumulative_entries <= entries_per_order)
        .groupBy("order")
        .agg(
            F.min(when(col("fits"), col("count"))).alias("least"),
            bool_and("fits").alias("all_fit"),
        )
    )


def _with_gains(features: DataFrame, n_orders: int) -> tuple[list[str], DataFrame]:
    """Return languages by descending data size, and features with ``entries`` as ``gains``."""
    counts = (
        features.select("order", inline("entries"))
        .groupBy("lang", "order")
        .sum("count")
    )
    by_language = {}
    for language, order, total in counts.collect():
        by_language.setdefault(language, [1] * n_orders)[order] = total
    languages = sorted(
        by_language, key=lambda language: (-max(by_language[language]), language)
    )
    totals = np.array([by_language[language] for language in languages]).reshape(
        -1, n_orders
    )
    scales = lit((totals.max(axis=0, initial=1) / _UNSEEN_COUNT / totals).ravel())

    def compute_gain(entry: Column) -> Column:
        position = array_position(lit(languages).cast("array<string>"), entry["lang"])
        language_idx = (position - 1).cast("int")
        scale = scales[language_idx * n_orders + col("order")]
        return struct(language_idx, log(entry["count"] * scale).cast("float"))

    gains = map_from_entries(transform("entries", compute_gain))
    return languages, features.withColumn("gains", gains).drop("entries")


def _build_frequencies(entries: pa.Table) -> FeatureFrequencies:
    features = entries["feature"].to_numpy().view(np.uint64)
    sort_idx = np.argsort(features)
    offsets = run_offsets(features[sort_idx]).astype(np.int32)
    languages, gains = (
        entries[name].to_numpy()[sort_idx] for name in ("language", "gain")
    )
    return FeatureFrequencies(
        features[sort_idx][offsets[:-1]], offsets, languages, gains
    )


def train_languages(
    docs: DataFrame,
    max_ngram_length: int = MAX_NGRAM_LENGTH,
    max_entries: int = MAX_ENTRIES,
) -> LanguageModel:
    """Train a model from the word and n-gram counts of all rows with a non-null ``lang``.

    Frequencies are relative to the full counts, including duplicate rows. The most frequent
    features of each order, up to ``max_entries`` entries in total, are collected for broadcast; the
    rest stay in a materialized table tied to this session. Languages with no words are omitted.
    """
    labelled = docs.select(
        col("lang").cast("string"), sanitised_text().alias("text")
    ).dropna()
    features = materialize(
        labelled.mapInArrow(_count_words, "lang string, word string, count long")
        .groupBy("lang", "word")
        .agg(F.sum("count").alias("count"))
        .mapInArrow(
            partial(_count_features, max_ngram_length),
            "lang string, order int, feature long, count long",
        )
        .groupBy("lang", "order", "feature")
        .agg(F.sum("count").alias("count"))
        .groupBy("order", "feature")
        .agg(
            F.sum("count").alias("count"),
            collect_list(struct("lang", "count")).alias("entries"),
        )
    )
    n_orders = max_ngram_length + 1
    languages, table = _with_gains(features, n_orders)
    thresholds = materialize(_count_thresholds(features, max_entries // n_orders))
    entries = (
        join_lookup(table, thresholds, ["order"])
        .filter(col("count") >= col("least"))
        .select("order", "feature", explode("gains").alias("language", "gain"))
        .toArrow()
    )
    orders = [
        _build_frequencies(entries.filter(pc.field("order") == order))
        for order in range(n_orders)
    ]
    fits_in_broadcast = thresholds.filter(~col("all_fit")).isEmpty()
    return LanguageModel(
        languages, orders, None if fits_in_broadcast else table.drop("count")
    )


def word_gains(model: LanguageModel, words: pa.Array) -> np.ndarray:
    """Return the gain per word and language, from the first backoff level with a match."""
    n_languages = len(model.languages)
    word_idx = np.arange(len(words))
    gains = model.orders[_WORD_LEVEL_ORDER].mean_gains(
        word_idx, hashes(words), (len(words), n_languages)
    )
    for length in range(len(model.orders) - 1, _WORD_LEVEL_ORDER, -1):
        unknown_idx = np.flatnonzero(np.isnan(gains[:, 0]))
        ngrams = _hash_ngrams(words.take(unknown_idx), length)
        gains[unknown_idx] = model.orders[length].mean_gains(
            *ngrams, (len(unknown_idx), n_languages)
        )
    return np.nan_to_num(gains)


def _sum_gains_by_text(words: Words, gains: np.ndarray) -> np.ndarray:
    text_idx = offsets_to_segment_ids(words.bounds)
    n_texts = len(words.bounds) - 1
    sums = [np.bincount(text_idx, gain[words.ids], n_texts) for gain in gains.T]
    return np.column_stack(sums).astype(np.float64)


def _identify(broadcast_model: Broadcast[LanguageModel], texts: pa.Array) -> pa.Array:
    model = broadcast_model.value
    words = split_words(normalise_text(texts), LETTERS)
    totals = _sum_gains_by_text(words, word_gains(model, words.vocabulary))
    # Words are strongly correlated, so logits grow only with the square root of the word count.
    logits = totals / np.sqrt(np.diff(words.bounds).clip(min=1))[:, None]
    confidence = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
    has_letter = pc.match_substring_regex(texts, r"\pL")
    best_language = pa.array(model.languages).take(totals.argmax(axis=1))
    return to_struct_array(
        language=pc.if_else(has_letter, best_language, UNDETERMINED),
        score=pc.if_else(has_letter, confidence, 0.0),
    )


def _score_broadcast_words(
    broadcast_model: Broadcast[LanguageModel], texts: pa.Array
) -> pa.Array:
    """For each text, sum the gains of words in the broadcast model and count each other word."""
    model = broadcast_model.value
    words = split_words(normalise_text(texts), LETTERS)
    vocab_size = len(words.vocabulary)
    n_languages = len(model.languages)
    features = hashes(words.vocabulary)
    gains = model.orders[_WORD_LEVEL_ORDER].mean_gains(
        np.arange(vocab_size), features, (vocab_size, n_languages)
    )
    totals = _sum_gains_by_text(words, np.nan_to_num(gains)).ravel()
    is_rare = np.isnan(gains[:, 0])[words.ids]
    flat_idx = (
        offsets_to_segment_ids(words.bounds)[is_rare] * vocab_size + words.ids[is_rare]
    )
    flat_idx, counts = np.unique(flat_idx, return_counts=True)
    text_idx, word_idx = np.divmod(flat_idx, max(vocab_size, 1))
    rare_words = to_struct_array(
        word=words.vocabulary.take(word_idx).cast(pa.string()), uses=counts
    )
    return to_struct_array(
        common=to_list_array(np.arange(len(totals)) // n_languages, totals, len(texts)),
        n_words=np.diff(words.bounds),
        has_letter=pc.match_substring_regex(texts, r"\pL"),
        rare=to_list_array(text_idx, rare_words, len(texts)),
    )


def _word_features(words: pa.Array) -> pa.Array:
    return pa.array(hashes(words).view(np.int64))


def _backoff_ngrams(
    broadcast_model: Broadcast[LanguageModel], words: pa.Array
) -> pa.Array:
    """List each word's n-grams, longest first, until an order matches the broadcast model."""
    orders = broadcast_model.value.orders
    unknown_idx = np.arange(len(words))
    chunks = [np.empty((0, 3), int)]
    for length in range(len(orders) - 1, _WORD_LEVEL_ORDER, -1):
        word_idx, ngram_hashes = _hash_ngrams(words.take(unknown_idx), length)
        columns = (
            unknown_idx[word_idx],
            np.full(len(word_idx), length),
            ngram_hashes.view(np.int64),
        )
        chunks.append(np.column_stack(columns))
        unknown_idx = np.delete(
            unknown_idx, word_idx[find_sorted(orders[length].hashes, ngram_hashes) >= 0]
        )
    ngrams = np.concatenate(chunks)
    word_idx, order, feature = ngrams[np.argsort(ngrams[:, 0], kind="stable")].T
    return to_list_array(
        word_idx,
        to_struct_array(order=order.astype(np.int32), feature=feature),
        len(words),
    )


def _aggregate_per_language(
    model: LanguageModel, agg_func: Callable[[Column], Column]
) -> Column:
    """Aggregate ``gains`` into an array with one value per language; missing gains count as 0."""
    gains = (try_element_at("gains", lit(i)) for i in range(len(model.languages)))
    return array(*(agg_func(coalesce(gain.cast("double"), lit(0.0))) for gain in gains))


def _word_gains_by_join(
    words: DataFrame, model: LanguageModel, broadcast_model: Broadcast[LanguageModel]
) -> DataFrame:
    """Compute ``gains`` per distinct ``word`` like ``word_gains``, by joining ``model.table``."""
    hashed_words = words.select(col("word").alias("text")).withColumn(
        "feature", map_text_chunks(_word_features, "long")
    )
    known_words = model.table.filter(col("order") == _WORD_LEVEL_ORDER)
    joined = materialize(
        hashed_words.join(known_words, "feature", "left").select("text", "gains")
    )
    ngram_array = map_text_chunks(
        partial(_backoff_ngrams, broadcast_model),
        "array<struct<order int, feature long>>",
    )
    ngrams = joined.filter(isnull("gains")).select("text", inline(ngram_array))
    means = _aggregate_per_language(model, lambda gain: avg(gain).cast("float"))
    language_idx = lit(list(range(len(model.languages))))
    backoff_gains = (
        salted_join(
            ngrams,
            model.table.filter(col("order") != _WORD_LEVEL_ORDER),
            ["order", "feature"],
        )
        .groupBy("text", "order")
        .agg(means.alias("means"))
        .groupBy("text")
        .agg(map_from_arrays(language_idx, max_by("means", "order")))
    )
    return joined.filter(isnotnull("gains")).union(backoff_gains).toDF("word", "gains")


def _identify_by_join(
    docs: DataFrame, model: LanguageModel, broadcast_model: Broadcast[LanguageModel]
) -> DataFrame:
    join_key = xxhash64(sanitised_text()).alias("key")
    partial_scores = map_text_chunks(
        partial(_score_broadcast_words, broadcast_model),
        "common array<double>, n_words long, has_letter boolean,"
        " rare array<struct<word string, uses long>>",
    )
    scored = materialize(
        docs.select(join_key, partial_scores.alias("parts")).select("key", "parts.*")
    )
    rare_words = scored.select("key", inline("rare"))
    word_counts = materialize(rare_words.groupBy("word").count())
    rare_gains = (
        salted_join(
            rare_words,
            _word_gains_by_join(word_counts, model, broadcast_model),
            ["word"],
            loads=word_counts,
        )
        .groupBy("key")
        .agg(
            _aggregate_per_language(
                model, lambda gain: F.sum(gain * col("uses"))
            ).alias("rest")
        )
    )
    first_values = (
        first(name).alias(name) for name in ("common", "n_words", "has_letter")
    )
    distinct_texts = scored.groupBy("key").agg(count("*").alias("count"), *first_values)

    def predict(totals: Column) -> Column:
        max_total = array_max(totals)
        temperature = sqrt(greatest("n_words", lit(1)))
        exp_sum = aggregate(
            totals, lit(0.0), lambda acc, x: acc + exp((x - max_total) / temperature)
        )
        best_language = element_at(
            lit(model.languages), array_position(totals, max_total).cast("int")
        )
        return struct(
            when(col("has_letter"), best_language)
            .otherwise(UNDETERMINED)
            .alias("language"),
            when(col("has_letter"), 1 / exp_sum).otherwise(0.0).alias("score"),
        )

    # Rare-word gains were summed over all duplicates of a text, so divide by the row count.
    total_gains = zip_with(
        "common", "rest", lambda common, rare: common + rare / col("count")
    )
    predictions = distinct_texts.join(rare_gains, "key", "left").select(
        "key", let(coalesce(total_gains, "common"), predict).alias("verdict")
    )
    keyed_docs = docs.select(join_key, struct("*").alias("row"))
    row = col("row").withField("lang_pred", col("verdict.language"))
    return (
        salted_join(keyed_docs, predictions, ["key"], "left", loads=distinct_texts)
        .select(row.withField("score", col("verdict.score")).alias("row"))
        .select("row.*")
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, based only on each row's text.

    Texts with no letters get "und" and a score of 0, as do all texts if the model has no languages.
    Ties are broken by most training data, then by language name.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    # A broadcast is loaded once per Python worker, whereas a closure is copied for every task.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        replace(model, table=None)
    )
    if model.table is not None:
        return _identify_by_join(docs, model, broadcast_model)
    prediction = map_text_chunks(
        partial(_identify, broadcast_model), "language string, score double"
    )
    return docs.withColumns(
        {"lang_pred": prediction["language"], "score": prediction["score"]}
    )
