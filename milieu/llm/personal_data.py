"""Redact personal data (PII) and the context terms that could re-identify it.

The protected *entities* are email addresses, IP addresses, card numbers and phone numbers. Masking
an entity is not enough if a nearby term, such as a rare name, co-occurs with it and seldom appears
elsewhere. Following Sánchez and Batet, "C-sanitized" (2016), a term's *disclosure* of an entity is
their pointwise mutual information (PMI) divided by the entity's information content, both estimated
from document frequencies over the whole corpus. A score of 1 means the term fully discloses it.

This module uses only built-in Spark functions.
"""

from __future__ import annotations

import codecs
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milieu.llm.corpus import read_table, row_key, texts, document_text
from milieu.llm.stages import settle
from milieu.operators.joins import null_safe_join

# Candidate regex for each kind. The lookbehinds and possessive quantifiers do not affect matches;
# they keep Java's matcher linear and avoid stack overflows on long runs of letters or digits.
PII_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TERM_KIND = "term"
SPAN_KINDS = (*PII_PATTERNS, TERM_KIND)

# Prefilter: a text can only match a kind's pattern if it contains this substring.
_REQUIRED_SUBSTRINGS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
_WORD_PATTERN = r"[\p{L}\p{M}]+"
_NEXT_WORD_PATTERN = r"\G[^\p{L}\p{M}]*+[\p{L}\p{M}]+"
_ENTITY_KEYS = ("kind", "value")


class DisclosureThresholds(NamedTuple):
    """Thresholds that control which terms are sanitised.

    A term co-occurs with an entity if it is within ``context_words`` of it. A pair is scored if it
    appears in at least ``min_texts`` distinct texts; the default is 1 because most people are
    mentioned only once. A term is abbreviated to its initial if its disclosure is at least
    ``generalise``, and removed entirely if it is at least ``remove``.
    """

    context_words: int = 8
    min_texts: int = 1
    generalise: float = 0.75
    remove: float = 0.95


def _passes_luhn(digits: Column) -> Column:
    def add_digit(checksum: Column, position: Column) -> Column:
        digit = F.substring(digits, -position, 1).cast("int")
        doubled = 2 * digit - F.when(digit > 4, 9).otherwise(0)
        return checksum + F.when(position % 2 == 0, doubled).otherwise(digit)

    return (
        F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit) % 10
        == 0
    )


def _normalize_entity(kind: Column, match: Column) -> Column:
    """Return the canonical form of a candidate, or null if it fails validation for its kind."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    is_valid_ip = F.forall(
        F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255
    )
    is_valid_card = F.when(F.length(digits).between(12, 19), _passes_luhn(digits))
    return (
        F.when(kind == "email", F.lower(match))
        .when(kind == "ip", F.when(is_valid_ip, match))
        .when(kind == "card", F.when(is_valid_card, digits))
        .when(F.length(digits).between(9, 15), digits)
    )


def _extract_terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)


def _with_span_offsets(segments: DataFrame, *keys: str) -> DataFrame:
    """Convert each segment's ``pos``, ``length`` and ``advance`` to ``start`` and ``end`` offsets.

    Identical segments from duplicate rows are deduplicated, with their count stored in ``copies``.
    """
    cumulative_window = Window.partitionBy("row", *keys).orderBy("pos")
    return (
        segments.groupBy(*segments.columns)
        .agg(F.count("*").alias("copies"))
        .withColumn("end", F.sum("advance").over(cumulative_window).cast("int"))
        .withColumn("start", F.col("end") - F.col("length"))
        .drop("pos", "length", "advance")
    )


def _extract_candidates() -> Column:
    """Return an array of structs holding each ``kind`` and its regex ``matches`` in ``text``."""
    candidates = []
    for kind, pattern in PII_PATTERNS.items():
        matches = F.regexp_extract_all("text", F.lit(pattern), 0)
        prefiltered = F.when(
            F.col("text").contains(_REQUIRED_SUBSTRINGS[kind]), matches
        ).otherwise(F.array())
        candidates.append(
            F.struct(F.lit(kind).alias("kind"), prefiltered.alias("matches"))
        )
    return F.array(*candidates)


def _has_entity() -> Column:
    def has_valid_match(candidates: Column) -> Column:
        kind = candidates["kind"]
        matches = candidates["matches"]
        return F.exists(
            matches, lambda match: _normalize_entity(kind, match).isNotNull()
        )

    return F.exists(_extract_candidates(), has_valid_match)


def _filter_docs_with_entities(docs: DataFrame) -> DataFrame:
    """Return the ``row`` key and text of documents with an entity; only these are ever shuffled."""
    return settle(
        texts(docs).filter(_has_entity()).select(row_key().alias("row"), "text")
    )


def _extract_mentions(pii_docs: DataFrame, context_words: int) -> DataFrame:
    """Return each ``row``'s entities as ``kind``, ``value``, ``start``, ``end`` and ``context``."""
    text, kind = F.col("text"), F.col("kind")
    gaps = F.coalesce(
        *(
            F.when(kind == name, F.split(text, PII_PATTERNS[name]))
            for name in PII_PATTERNS
        )
    )
    matches_df = (
        pii_docs.select("row", "text", F.inline(_extract_candidates()))
        .filter("size(matches) > 0")
        .withColumn("gaps", gaps)
        .withColumn("later_gaps", F.expr("slice(gaps, 2, size(matches))"))
        .select(
            "row", "kind", F.posexplode(F.arrays_zip("matches", "gaps", "later_gaps"))
        )
    )
    match, before, after = (
        F.col(f"col.{name}") for name in ("matches", "gaps", "later_gaps")
    )
    surrounding_terms = (F.reverse(_extract_terms(before)), _extract_terms(after))
    context = F.array_union(
        *(F.slice(terms, 1, context_words) for terms in surrounding_terms)
    )
    segments = matches_df.withColumn("value", _normalize_entity(kind, match)).select(
        "row",
        *_ENTITY_KEYS,
        "pos",
        F.length(match).alias("length"),
        (F.length(before) + F.length(match)).alias("advance"),
        F.when(F.col("value").isNotNull(), context).alias("context"),
    )
    return _with_span_offsets(segments, "kind").filter("value IS NOT NULL")


def _explode_context_terms(mentions: DataFrame) -> DataFrame:
    return mentions.select(
        "row", "copies", *_ENTITY_KEYS, F.explode("context").alias("term")
    ).distinct()


def _score_disclosures(
    docs: DataFrame, mentions: DataFrame, min_texts: int
) -> DataFrame:
    doc_count = docs.count()
    term_counts = (
        docs.select(
            F.explode(F.array_distinct(_extract_terms(document_text()))).alias("term")
        )
        .groupBy("term")
        .agg(F.count("*").alias("with_term"))
    )
    entity_counts = (
        mentions.select("row", "copies", *_ENTITY_KEYS)
        .distinct()
        .groupBy(*_ENTITY_KEYS)
        .agg(F.sum("copies").alias("with_entity"))
    )
    pair_counts = (
        _explode_context_terms(mentions)
        .groupBy(*_ENTITY_KEYS, "term")
        .agg(
            F.sum("copies").alias("with_both"),
            F.count_distinct("row.text_hash").alias("texts"),
        )
        .filter(F.col("texts") >= min_texts)
    )
    information_content = F.log2(F.lit(doc_count) / F.col("with_entity"))
    pmi = F.log2(F.col("with_both") / F.col("with_term")) + information_content
    joined_df = null_safe_join(
        null_safe_join(pair_counts, entity_counts, _ENTITY_KEYS), term_counts, ["term"]
    )
    return joined_df.drop("texts").withColumn(
        "disclosure", F.try_divide(pmi, information_content)
    )


def compute_term_disclosures(
    docs: DataFrame, thresholds: DisclosureThresholds = DisclosureThresholds()
) -> DataFrame:
    """Return each scored entity-term pair with its document counts and ``disclosure``, for review.

    An entity that appears in every document has zero information content, so its scores are null.
    """
    mentions = settle(
        _extract_mentions(_filter_docs_with_entities(docs), thresholds.context_words)
    )
    return _score_disclosures(docs, mentions, thresholds.min_texts)


def _find_term_spans(
    pii_docs: DataFrame,
    mentions: DataFrame,
    disclosures: DataFrame,
    thresholds: DisclosureThresholds,
) -> DataFrame:
    """Return a span for each occurrence of a term that discloses an entity in the same document."""
    high_risk_pairs = disclosures.filter(F.col("disclosure") >= thresholds.generalise)
    high_risk_terms = settle(
        null_safe_join(
            _explode_context_terms(mentions), high_risk_pairs, [*_ENTITY_KEYS, "term"]
        )
        .groupBy("row", "term")
        .agg(F.max("disclosure").alias("disclosure"))
    )
    segments = (
        pii_docs.join(high_risk_terms, "row", "left_semi")
        .select(
            "row",
            F.posexplode(F.regexp_extract_all("text", F.lit(_NEXT_WORD_PATTERN), 0)),
        )
        .withColumn("word", F.regexp_extract("col", _WORD_PATTERN, 0))
        .selectExpr(
            "row", "pos", "word", "length(word) AS length", "length(col) AS advance"
        )
    )
    should_abbreviate = (F.col("disclosure") < thresholds.remove) & (
        F.length("word") > 1
    )
    replacement = F.when(should_abbreviate, F.expr("left(word, 1) || '.'")).otherwise(
        "[REMOVED]"
    )
    return (
        _with_span_offsets(segments)
        .withColumn("term", F.lower("word"))
        .join(high_risk_terms, ["row", "term"])
        .select(
            "row",
            F.lit(TERM_KIND).alias("kind"),
            "start",
            "end",
            replacement.alias("replacement"),
        )
    )


def _collect_spans(spans: DataFrame) -> DataFrame:
    """Collect each row's sorted ``spans``; ``covered`` is the maximum end of preceding spans."""
    span_window = Window.partitionBy("row").orderBy("start", "rank")
    max_previous_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span = F.struct("start", "rank", "end", "kind", "replacement", "covered")
    return (
        spans.withColumn(
            "rank", F.array_position(F.lit(list(SPAN_KINDS)), F.col("kind"))
        )
        .withColumn("covered", F.coalesce(max_previous_end, F.lit(0)))
        .filter((F.col("kind") != TERM_KIND) | (F.col("end") > F.col("covered")))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace the spans. Fixed-width UTF-32 lets each gap be sliced without rescanning the text."""

    def render_spans(utf32_text: Column) -> Column:
        def render_span(span: Column) -> Column:
            gap = F.substring(
                utf32_text,
                4 * span["covered"] + 1,
                4 * (span["start"] - span["covered"]),
            )
            before = F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), gap), "UTF-32")
            return F.when(
                span["end"] > span["covered"], F.concat(before, span["replacement"])
            )

        return F.transform(spans, render_span)

    suffix = F.substr(text, F.coalesce(F.array_max(spans["end"]), F.lit(0)) + 1)
    return F.concat_ws(
        "", F.transform(F.array(F.encode(text, "UTF-32")), render_spans)[0], suffix
    )


def sanitise(
    docs: DataFrame, thresholds: DisclosureThresholds = DisclosureThresholds()
) -> DataFrame:
    """Return each row's ``doc_id``, its sanitised ``text`` and the ``spans`` that were replaced.

    Entities are the leftmost non-overlapping matches of each kind that pass validation: octets up
    to 255 for IPs, 12 to 19 digits and a valid Luhn checksum for cards, 9 to 15 digits for phones.
    Each is replaced with a placeholder for its kind, such as ``[EMAIL]``. A disclosing term is
    sanitised throughout any document where it appears near its entity, so documents without
    entities are never modified.

    Spans have ``kind``, ``start`` and an exclusive ``end``, in code points of the original text.
    They are sorted by start, then by ``SPAN_KINDS`` order. Spans of different kinds may overlap.
    Null text is returned as an empty string with no spans.
    """
    pii_docs = _filter_docs_with_entities(docs)
    mentions = settle(_extract_mentions(pii_docs, thresholds.context_words))
    entity_spans = mentions.selectExpr(
        "row", "kind", "start", "end", "'[' || upper(kind) || ']' AS replacement"
    )
    disclosures = _score_disclosures(docs, mentions, thresholds.min_texts)
    term_spans = _find_term_spans(pii_docs, mentions, disclosures, thresholds)
    redacted_df = pii_docs.join(
        _collect_spans(entity_spans.unionByName(term_spans)), "row"
    ).select(
        "row.doc_id",
        _redact_spans(F.col("text"), F.col("spans")).alias("text"),
        F.expr(
            "transform(spans, s -> struct(s.kind AS kind, s.start AS start, s.end AS end))"
        ),
    )
    unchanged_df = texts(docs).filter(~_has_entity()).withColumn("spans", F.array())
    return unchanged_df.union(redacted_df)


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sanitise the corpus and return each document's counts by kind, spans and SHA-256 digests."""
    return sanitise(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        *(
            F.size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_PATTERNS
        ),
        F.sha2(_format_spans(_filter_spans_by_kind(*PII_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans")).alias("spans"),
        F.size(_filter_spans_by_kind(TERM_KIND)).cast("long").alias("n_terms"),
        F.sha2("text", 256).alias("sanitised_sha256"),
    )
