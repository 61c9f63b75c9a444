"""Mask personal data (PII) and the terms that could re-identify it after masking.

The protected entities are those detected by the ``identifiers`` module. A term discloses a fraction
PMI(entity; term) / IC(entity) of an entity's information (Sanchez and Batet, 2016), where 1 means
that the term only ever occurs with the entity. Both quantities are estimated from document
frequencies over the whole corpus. In documents that mention an entity, a term that reaches the
threshold is generalised to a prefix, or redacted if the prefix also discloses too much.

Everything is a DataFrame expression, and documents without an identifier are never shuffled.
"""

from __future__ import annotations

import codecs
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_prepend,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    decode,
    encode,
    explode,
    flatten,
    format_string,
    greatest,
    least,
    left,
    length,
    lit,
    log,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from transfer_atlas.llm.documents import keyed
from transfer_atlas.llm.expressions import let, running, sorted_contains, sanitised_text
from transfer_atlas.llm.identifiers import IDENTIFIER_KINDS, identifier_spans, located
from transfer_atlas.operators.skew import join_lookup, salted_join
from transfer_atlas.runtime import materialize

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
REDACTION_MARKER = "[REMOVED]"
SPAN_FIELDS = ("kind", "start", "end", "mask")


@dataclass(frozen=True)
class DisclosureRule:
    """Thresholds for deciding whether a term discloses an entity.

    A term and an entity co-occur in every document that contains both. The term must disclose at
    least ``max_disclosure`` of the entity, and they must co-occur in ``min_texts`` distinct texts.
    A term is generalised to its first ``stem`` letters, or to its first half if that is shorter.

    One text is enough by default, since a name seen only once, next to an address, identifies it.
    The term must then lie within ``context`` code points of a mention, because counts from a
    single text cannot distinguish a name from any other rare word in it.
    """

    context: int = 100
    min_texts: int = 1
    max_disclosure: float = 0.9
    stem: int = 3


def _extract_terms(text: Column) -> Column:
    return transform(
        regexp_extract_all(text, lit(WORD_PATTERN), 0), lambda word: lower(word)
    )


def _generalise_term(term: Column, rule: DisclosureRule) -> Column:
    prefix_length = least(lit(rule.stem), (length(term) / 2).cast("int"))
    return concat(left(term, prefix_length), lit("*"))


def _explode_term_forms(rule: DisclosureRule) -> Column:
    """Explode ``term`` into its original and generalised forms, which are scored the same way."""
    return explode(array("term", _generalise_term(col("term"), rule))).alias("form")


def _to_fixed_width(text: Column) -> Column:
    """Encode text as UTF-32 so it can be sliced without scanning from the start."""
    return encode(text, "UTF-32")


def _excerpt(utf32: Column, start: Column, end: Column) -> Column:
    # The decoder strips one leading byte-order mark, so prepend one to preserve any in the text.
    bom = lit(codecs.BOM_UTF32_BE)
    return decode(
        concat(bom, substr(utf32, 4 * start + 1, 4 * (end - start))), "UTF-32"
    )


def _rows_with_identifiers(rows: DataFrame) -> DataFrame:
    """Materialize the keyed rows that contain an identifier, adding a ``mentions`` column."""
    with_mentions = rows.withColumn(
        "mentions", identifier_spans(sanitised_text("row.text"))
    )
    return materialize(with_mentions.filter(size("mentions") > 0))


def _extract_context_terms(pii_docs: DataFrame, rule: DisclosureRule) -> DataFrame:
    """Return ``text_hash``, ``entity`` and ``form`` for a row's distinct terms near each entity."""

    def entity_term_pairs(utf32: Column, mention: Column) -> Column:
        start = greatest(mention["start"] - rule.context - 1, lit(0))
        end = mention["end"] + rule.context + 1
        # Padding merges with any word truncated by the excerpt, and the two are dropped together.
        left_pad = when(mention["start"] > rule.context, "x").otherwise("x ")
        right_pad = when(4 * end <= length(utf32), "x").otherwise(" x")
        terms = let(
            _extract_terms(concat(left_pad, _excerpt(utf32, start, end), right_pad)),
            lambda padded: F.slice(padded, 2, size(padded) - 2),
        )
        entity = xxhash64(mention["kind"], mention["value"])
        return let(
            entity, lambda e: transform(terms, lambda term: concat_ws(" ", e, term))
        )

    context_pairs = let(
        _to_fixed_width(sanitised_text()),
        lambda utf32: flatten(
            transform("mentions", lambda mention: entity_term_pairs(utf32, mention))
        ),
    )
    # Pairs are strings because array_distinct takes quadratic time on structs.
    pair = split("pair", " ")
    return (
        pii_docs.select(
            "text_hash", explode(array_distinct(context_pairs)).alias("pair")
        )
        .select(
            "text_hash", pair[0].cast("long").alias("entity"), pair[1].alias("term")
        )
        .select("text_hash", "entity", _explode_term_forms(rule))
    )


def _meets_disclosure_threshold(
    joint_count: Column, entity_count: Column, n_docs: int, rule: DisclosureRule
) -> Column:
    """Check whether PMI / IC, from these counts and ``with_form``, reaches the threshold."""
    information_content = log(lit(n_docs) / entity_count)
    pmi = information_content + log(joint_count / col("with_form"))
    return try_divide(pmi, information_content) >= rule.max_disclosure


def _find_candidate_forms(
    docs: DataFrame, pii_docs: DataFrame, n_docs: int, rule: DisclosureRule
) -> DataFrame:
    """Return ``count`` and ``with_form`` for each candidate ``form`` per ``text_hash`` with PII.

    A form is pruned if it would miss the threshold even if all its occurrences in PII documents
    were with the rarest possible entity.
    """

    def count_forms(df: DataFrame, output_col: str) -> DataFrame:
        forms = df.groupBy("term").count().select(_explode_term_forms(rule), "count")
        return forms.groupBy("form").agg(F.sum("count").alias(output_col))

    terms = explode(array_distinct(_extract_terms(sanitised_text()))).alias("term")
    pii_doc_terms = pii_docs.select("text_hash", terms)
    form_counts = materialize(count_forms(pii_doc_terms, "count"))
    candidates = materialize(
        form_counts.join(count_forms(docs.select(terms), "with_form"), "form")
        .filter(_meets_disclosure_threshold(col("count"), lit(1), n_docs, rule))
        .drop("count")
    )
    occurrences = join_lookup(
        pii_doc_terms.select("text_hash", _explode_term_forms(rule)),
        candidates,
        ["form"],
        loads=form_counts,
    )
    return materialize(occurrences.groupBy("text_hash", "form", "with_form").count())


def _find_cooccurrences(
    pii_docs: DataFrame, candidates: DataFrame, rule: DisclosureRule
) -> DataFrame:
    """Pair candidates with each co-occurring ``entity``; ``needed`` is the minimum text count."""
    entity_hashes = transform("mentions", lambda m: xxhash64(m["kind"], m["value"]))
    mentions = materialize(
        pii_docs.select(
            "text_hash", explode(array_distinct(entity_hashes)).alias("entity")
        )
        .groupBy("text_hash", "entity")
        .count()
    )
    entities = materialize(
        mentions.groupBy("entity").agg(
            F.sum("count").alias("with_entity"),
            count("*").alias("texts"),
            bit_xor("text_hash").alias("text_set"),
        )
    )
    context_terms = (
        _extract_context_terms(pii_docs, rule)
        .groupBy("text_hash", "form")
        .agg(collect_set("entity").alias("entities"))
        .join(candidates, ["text_hash", "form"])
        .select(*candidates.columns, explode("entities").alias("entity"))
    )
    context_pairs = join_lookup(
        materialize(context_terms), entities.select("entity", "with_entity"), ["entity"]
    )
    # Entities found in the same set of texts have identical counts, so treat them as one.
    # Otherwise multiple versions of a contact directory would pair every address with every name.
    min_shared_texts = max(rule.min_texts, 2)
    document_pairs = (
        join_lookup(
            mentions, entities.filter(col("texts") >= min_shared_texts), ["entity"]
        )
        .select("text_hash", col("text_set").alias("entity"), "with_entity")
        .distinct()
        .join(candidates, "text_hash")
        .withColumn("needed", lit(min_shared_texts))
    )
    return materialize(
        context_pairs.withColumn("needed", lit(rule.min_texts)).unionByName(
            document_pairs
        )
    )


def _find_risky_forms(
    docs: DataFrame, pii_docs: DataFrame, rule: DisclosureRule
) -> DataFrame:
    """Return, per ``text_hash``, the sorted ``risky`` forms that disclose one of its entities."""
    n_docs = docs.count()
    cooccurrences = _find_cooccurrences(
        pii_docs, _find_candidate_forms(docs, pii_docs, n_docs, rule), rule
    )
    risky_pairs = materialize(
        cooccurrences.groupBy("entity", "form", "with_entity", "with_form", "needed")
        .agg(F.sum("count").alias("with_both"), count("*").alias("texts"))
        .filter(col("texts") >= col("needed"))
        .filter(
            _meets_disclosure_threshold(
                col("with_both"), col("with_entity"), n_docs, rule
            )
        )
        .select("entity", "form")
    )
    return (
        join_lookup(cooccurrences, risky_pairs, ["entity", "form"])
        .groupBy("text_hash")
        .agg(sort_array(collect_set("form")).alias("risky"))
    )


def _add_term_spans(text: Column, rule: DisclosureRule) -> Column:
    """Return spans for ``mentions`` and ``risky`` words they do not cover, each with a ``mask``."""
    risky = col("risky")

    def build_word_span(word: Column, end: Column) -> Column:
        return struct(
            (end - length(word)).alias("start"),
            lit(len(IDENTIFIER_KINDS)).alias("rank"),
            end.alias("end"),
            lit("term").alias("kind"),
            lower(word).alias("value"),
        )

    def build_mask(span: Column) -> Column:
        generalised = _generalise_term(span["value"], rule)
        return (
            when(span["kind"] != "term", format_string("[%S]", span["kind"]))
            .when(sorted_contains(risky, generalised), REDACTION_MARKER)
            .otherwise(generalised)
        )

    def resolve_overlaps(spans: Column) -> Column:
        running_max_end = running(spans["end"], lambda acc, x: greatest(acc, x))
        annotated = zip_with(
            spans,
            F.slice(array_prepend(running_max_end, 0), 1, size(spans)),
            lambda span, prev_end: span.withField("covered_to", prev_end).withField(
                "mask", build_mask(span)
            ),
        )
        return F.filter(
            annotated, lambda s: (s["kind"] != "term") | (s["end"] > s["covered_to"])
        )

    term_spans = F.filter(
        located(text, WORD_PATTERN, build_word_span),
        lambda w: sorted_contains(risky, w["value"]),
    )
    all_spans = when(risky.isNotNull(), sort_array(concat("mentions", term_spans)))
    return let(coalesce(all_spans, "mentions"), resolve_overlaps)


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with its mask, skipping spans contained in another."""

    def apply_masks(utf32: Column) -> Column:
        parts = transform(
            F.filter(spans, lambda span: span["end"] > span["covered_to"]),
            lambda span: concat(
                _excerpt(
                    utf32,
                    span["covered_to"],
                    greatest(span["covered_to"], span["start"]),
                ),
                span["mask"],
            ),
        )
        suffix = _excerpt(
            utf32, array_max(spans["end"]), (length(utf32) / 4).cast("int")
        )
        return concat(array_join(parts, ""), suffix)

    return let(_to_fixed_width(text), apply_masks)


def sanitise(docs: DataFrame, rule: DisclosureRule = DisclosureRule()) -> DataFrame:
    """Add the PII ``spans`` and the ``sanitised`` text to every row.

    A span has a ``kind`` (email, ip, card, phone, or term for a disclosing word), ``start`` and
    exclusive ``end`` in code points, and the ``mask`` that replaces it. Spans are sorted by start
    and then by kind as listed. A disclosing term is masked wherever it occurs in the document.

    Documents without identifiers are never masked, whatever terms they contain. Duplicate rows are
    all returned and all counted, but copies of one text count only once towards ``min_texts``.
    Ids may be null. An entity that occurs in every document has no information to disclose.
    """
    rows = keyed(docs)
    text = sanitised_text("row.text")
    pii_docs = _rows_with_identifiers(rows).select("key.text_hash", "row", "mentions")
    # Flatten the columns, or Spark carries the whole text along with every exploded term.
    risky_forms = _find_risky_forms(
        docs, pii_docs.select("text_hash", "row.text", "mentions"), rule
    )
    spans = transform(
        "found", lambda span: struct(*(span[f].alias(f) for f in SPAN_FIELDS))
    )
    masked_docs = (
        salted_join(pii_docs, risky_forms, ["text_hash"], "left")
        .select("row", _add_term_spans(text, rule).alias("found"))
        .select(
            "row",
            spans.alias("spans"),
            _mask_spans(text, col("found")).alias("sanitised"),
        )
    )
    clean_docs = rows.filter(size(identifier_spans(text)) == 0).select(
        "row", array(), text
    )
    row = (
        col("row")
        .withField("spans", col("spans"))
        .withField("sanitised", col("sanitised"))
    )
    return masked_docs.union(clean_docs).select(row.alias("row")).select("row.*")
