"""Document- and sentence-level toxicity scoring, trained on document-level labels only.

A document is a bag of sentences and is toxic if any sentence is (``noisy_or``). A sentence's
features (cues) are its words and their prefixes, so one stem covers all its inflections in any
language. Spark extracts features from the labelled documents and selects candidates; training
needs only the few sentences that contain a candidate.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    inline,
    xxhash64,
)

from transfer_atlas.llm import noisy_or
from transfer_atlas.llm.arrays import (
    expand_ranges,
    find_sorted,
    to_list_array,
    offsets_to_segment_ids,
    to_struct_array,
    run_offsets,
    utf8_bytes,
)
from transfer_atlas.llm.batches import map_text_chunks
from transfer_atlas.llm.words import normalise_text, hashes, split_words
from transfer_atlas.runtime import materialize

THRESHOLD = 0.5
STEM_LENGTHS = (3, 4, 5, 6, 7)

_PREDICTION_SCHEMA = (
    "score double, sentences array<struct<start long, end long, score double>>"
)


@dataclass(frozen=True)
class ToxicityTrainingSettings:
    """Sampling and feature selection limits for training.

    Training uses at most ``max_documents`` labelled documents, sampled by a hash of their ids.
    The ``max_candidates`` features that best explain the labels are evaluated, and up to
    ``max_cues`` are selected. Each must increase the log-likelihood by ``min_gain``.
    """

    max_documents: int = 50_000
    max_candidates: int = 20_000
    max_cues: int = 1_000
    min_gain: float = 7.0


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes and the sentence-level model that uses them."""

    cues: np.ndarray
    sentences: noisy_or.NoisyOr


def _split_sentences(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly into sentences and return them with each text's sentence offsets.

    A sentence ends with a line feed, or with the space after ".", "!" or "?".
    """
    data, text_offsets = utf8_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:] = data == ord("\n")
    is_boundary[2:] |= (data[1:] == ord(" ")) & np.isin(
        data[:-1], list(b".!?"), kind="sort"
    )
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    sentences = pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)
    return sentences, np.searchsorted(offsets, text_offsets)


def _hash_features(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return (word id, hash) for each word and its shorter prefixes, sorted by word id."""
    # A trailing space distinguishes a full word from a prefix of a longer one.
    full_words = pc.binary_join_element_wise(vocabulary.cast(pa.string()), " ", "")
    word_lengths = pc.utf8_length(vocabulary).to_numpy()
    stem_word_ids = [np.flatnonzero(word_lengths > length) for length in STEM_LENGTHS]
    stems = [
        pc.utf8_slice_codeunits(full_words.take(ids), 0, n)
        for ids, n in zip(stem_word_ids, STEM_LENGTHS)
    ]
    encoded = pa.concat_arrays([full_words, *stems]).dictionary_encode()
    # Longer features sort first, so ties are broken in favour of the most specific one.
    length_rank = 15 - pc.utf8_length(encoded.dictionary).to_numpy().clip(
        max=15
    ).astype(np.uint64)
    feature_hashes = length_rank << 60 | hashes(encoded.dictionary) >> 4
    word_ids = np.concatenate([np.arange(len(full_words)), *stem_word_ids])
    sort_order = np.argsort(word_ids, kind="stable")
    return word_ids[sort_order], feature_hashes[encoded.indices.to_numpy()[sort_order]]


def _extract_features(
    sentences: pa.Array, known_hashes: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return sorted feature hashes, and the sentence id and feature id of each occurrence.

    ``known_hashes`` defaults to all features present. A feature is counted once for each distinct
    word in the sentence that produces it.
    """
    words = split_words(normalise_text(sentences))
    feature_word_ids, feature_hashes = _hash_features(words.vocabulary)
    known_hashes = (
        np.sort(pc.unique(feature_hashes)) if known_hashes is None else known_hashes
    )
    feature_ids = find_sorted(known_hashes, feature_hashes)
    offsets = np.searchsorted(
        feature_word_ids[feature_ids >= 0], np.arange(len(words.vocabulary) + 1)
    )
    pairs = np.sort((offsets_to_segment_ids(words.bounds) << 32) | words.ids)
    sentence_ids, word_ids = np.divmod(pairs[run_offsets(pairs)[:-1]], 2**32)
    pair_ids, positions = expand_ranges(offsets[word_ids], offsets[word_ids + 1])
    return (
        known_hashes,
        sentence_ids[pair_ids],
        feature_ids[feature_ids >= 0][positions],
    )


def _extract_document_features(texts: pa.Array) -> pa.Array:
    sentences, offsets = _split_sentences(texts)
    feature_hashes, sentence_ids, feature_ids = _extract_features(sentences)
    pairs, counts = np.unique(
        (offsets_to_segment_ids(offsets)[sentence_ids] << 32) | feature_ids,
        return_counts=True,
    )
    features = to_struct_array(
        cue=feature_hashes[pairs & 0xFFFFFFFF].view(np.int64), repeats=counts
    )
    return to_list_array(pairs >> 32, features, len(texts))


def _extract_sentence_features(candidates: np.ndarray, texts: pa.Array) -> pa.Array:
    sentences, offsets = _split_sentences(texts)
    _, sentence_ids, feature_ids = _extract_features(sentences, candidates)
    feature_offsets = run_offsets(sentence_ids)
    instances = pa.ListArray.from_arrays(
        feature_offsets.astype(np.int32), feature_ids.astype(np.int32)
    )
    return to_list_array(
        offsets_to_segment_ids(offsets)[sentence_ids[feature_offsets[:-1]]],
        instances,
        len(texts),
    )


def _score_texts(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    sentences, offsets = _split_sentences(texts)
    _, sentence_ids, feature_ids = _extract_features(sentences, model.cues)
    hazards = model.sentences.hazards(sentence_ids, feature_ids, len(sentences))
    text_ids = offsets_to_segment_ids(offsets)
    scores = noisy_or.probability(hazards)
    toxic_ids = np.flatnonzero(scores >= THRESHOLD)
    char_offsets = np.append(0, np.cumsum(pc.utf8_length(sentences).to_numpy()))
    text_starts = char_offsets[offsets[text_ids[toxic_ids]]]
    toxic_spans = to_struct_array(
        start=char_offsets[toxic_ids] - text_starts,
        end=char_offsets[toxic_ids + 1] - text_starts,
        score=scores[toxic_ids],
    )
    return to_struct_array(
        score=noisy_or.probability(
            model.sentences.bag_hazards(hazards, text_ids, len(texts))
        ),
        sentences=to_list_array(text_ids[toxic_ids], toxic_spans, len(texts)),
    )


def _select_candidate_features(
    examples: DataFrame, baseline_hazard: float, settings: ToxicityTrainingSettings
) -> np.ndarray:
    """Select the features with the highest individual log-likelihood gain."""
    features = map_text_chunks(
        _extract_document_features, "array<struct<cue long, repeats long>>"
    )
    gain = noisy_or.single_cue_gain(col("toxic"), col("repeats"), baseline_hazard)
    top_features = (
        examples.select("toxic", inline(features))
        .groupBy("cue")
        .agg(gain.alias("gain"), count_if("toxic").alias("toxic"))
        .filter(
            (col("toxic") > 1)
            & (col("gain") > settings.min_gain * noisy_or.CANDIDATE_FRACTION)
        )
        .orderBy(F.round("gain", 6).desc(), "cue")
        .limit(settings.max_candidates)
    )
    return np.sort(top_features.toArrow()["cue"].to_numpy().view(np.uint64))


def _build_bags(examples: DataFrame, candidates: np.ndarray) -> noisy_or.Bags:
    features = map_text_chunks(
        partial(_extract_sentence_features, candidates), "array<array<int>>"
    )
    by_id = examples.withColumn("cues", features).groupBy("doc_id", "toxic")
    table = by_id.agg(F.max("cues").alias("cues")).toArrow().sort_by("doc_id")
    bags = table["cues"].combine_chunks()
    instances = bags.flatten()
    return noisy_or.Bags(
        labels=table["toxic"].to_numpy().astype(bool),
        bag_of=bags.value_parent_indices().to_numpy(),
        instances=instances.value_parent_indices().to_numpy(),
        cues=instances.flatten().to_numpy(),
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicityTrainingSettings = ToxicityTrainingSettings(),
) -> ToxicityModel:
    """Fit the sentence-level model to ``labels`` with columns ``doc_id`` and ``toxic`` (0 or 1).

    Labels that are null, have a null id or match no document are ignored. A document with several
    labels is toxic if any is positive, and only one row per id is used in the fit. Unless both
    classes are present, the model has no features and predicts every document as non-toxic.
    """
    sample = materialize(
        labels.filter(col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(bool_or(col("toxic").cast("boolean")).alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(settings.max_documents)
    )
    examples = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    baseline_hazard = noisy_or.baseline_hazard(
        *sample.agg(count_if("toxic"), count("*")).first()
    )
    candidates = _select_candidate_features(examples, baseline_hazard, settings)
    selected, model = noisy_or.fit(
        _build_bags(examples, candidates),
        len(candidates),
        settings.max_cues,
        settings.min_gain,
    )
    return ToxicityModel(candidates[selected], model)


def _build_prediction_column(model: ToxicityModel) -> Column:
    return map_text_chunks(partial(_score_texts, model), _PREDICTION_SCHEMA)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if score >= 0.5) and ``toxic_sentences``.

    ``toxic_sentences`` lists the sentences that individually score at least 0.5, each with
    ``start`` and ``end`` in code points and its ``score``. A score depends only on the row's text;
    a text with no model features, such as an empty one, gets the model's leak probability.
    """
    prediction = _build_prediction_column(model)
    return docs.withColumns(
        {
            "score": prediction["score"],
            "predicted": (prediction["score"] >= THRESHOLD).cast("int"),
            "toxic_sentences": prediction["sentences"],
        }
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Keep the rows that ``score_toxicity`` predicts as non-toxic."""
    return docs.filter(_build_prediction_column(model)["score"] < THRESHOLD)
