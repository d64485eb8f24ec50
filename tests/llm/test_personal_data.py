"""Tests for PII detection against Python regexes, and for redaction of identifying terms.

All names, addresses and numbers here are synthetic.
"""

import hashlib
import math
import random
import re

from milieu.llm import personal_data
from tests.llm.corpora import (
    to_multiset,
    make_corpus,
    edge_case_rows,
    generate_text,
    sample_rows,
)
from tests.support import get_physical_plan


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    digits = extract_digits(match)
    doubled = [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]]
    return 12 <= len(digits) <= 19 and sum(digits[::-2] + doubled) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda m: all(int(octet) <= 255 for octet in m.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(extract_digits(m)) <= 15),
}
TEXT_FRAGMENTS = [
    *"@@..  -+(_é😀\n07",
    *(
        "a@b.example",
        "x",
        "1.2.3.4",
        "255.",
        "256.",
        "0001",
        "99999999999.",
        "+1 (555) 010-99",
    ),
    "4111 1111 1111 1111",
]


def find_reference_entities(text):
    entities = sorted(
        (match.start(), priority, f"{kind}:{match.start()}:{match.end()}")
        for priority, (kind, (pattern, is_valid)) in enumerate(PII_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    return [span for *_, span in entities]


def test_entities_are_valid_leftmost_regex_matches(spark, sample_dir, tmp_path):
    rng = random.Random(7)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=25)) for _ in range(400)]
    rows = [
        *edge_case_rows(),
        *sample_rows(sample_dir, "documents", "doc_id", "text"),
        *enumerate(
            [*texts, "a@b.c_d@e.f", "1 " * 30_000, "a@" + "b." * 30_000], 10_000
        ),
        *[(None, "at 10.0.0.1 or 10.0.0.2")] * 2,
    ]
    make_corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = personal_data.personal_data_spans(spark, str(tmp_path))
    assert not re.search("Python|Arrow|Pandas|ExistingRDD", get_physical_plan(result))

    def summarise(doc_id, spans):
        counts = (sum(span.startswith(kind) for span in spans) for kind in PII_RULES)
        return doc_id, *counts, hashlib.sha256(",".join(spans).encode()).hexdigest()

    actual = result.collect()
    assert to_multiset(row[:6] for row in actual) == to_multiset(
        summarise(i, find_reference_entities(t)) for i, t in rows
    )
    for row in actual:
        entities = [
            span for span in row.spans.split(",") if span.startswith(tuple(PII_RULES))
        ]
        assert summarise(row.doc_id, entities) == row[:6]


def build_pii_corpus(spark):
    texts = [
        "😀 Zorblat of Quux wrote from z@mail.example today. "
        + "and so on " * 9
        + "ZORBLAT",
        "Ask Z@mail.example, that is zorblat of Quux, today",
        "Once only: +1 4111 1111 1117, and Hapax",
        "Quux is a town",
    ]
    common_words = "of today wrote from and so on ask that is once only"
    return make_corpus(
        spark,
        enumerate(
            [*texts, *(f"{common_words} {generate_text(n, 5)}" for n in range(196))]
        ),
    )


def test_disclosure_is_mutual_information_over_information_content(spark):
    thresholds = personal_data.DisclosureThresholds(min_texts=2)
    rows = personal_data.compute_term_disclosures(
        build_pii_corpus(spark), thresholds
    ).collect()
    assert {(row.kind, row.value) for row in rows} == {("email", "z@mail.example")}
    expected_doc_frequency = {"zorblat": 2, "quux": 3, "of": 198, "today": 198}
    assert {row.term: row.with_term for row in rows} == expected_doc_frequency
    for row in rows:
        assert math.isclose(
            row.disclosure, math.log(200 / row.with_term) / math.log(200 / 2)
        )


def test_redacts_or_generalises_identifying_terms_only_in_documents_with_their_entity(
    spark,
):
    docs = build_pii_corpus(spark)
    result = sorted(personal_data.sanitise(docs).collect())
    assert [row.text for row in result[:3]] == [
        "😀 [REMOVED] of Q. wrote from [EMAIL] today. "
        + "and so on " * 9
        + "[REMOVED]",
        "Ask [EMAIL], that is [REMOVED] of Q., today",
        "Once only: [PHONE], and [REMOVED]",
    ]
    assert result[1].spans == [("email", 4, 18), ("term", 28, 35), ("term", 39, 43)]
    assert [tuple(row) for row in result[3:]] == [
        (*r[:2], []) for r in sorted(docs.collect())[3:]
    ]


def test_overlapping_entities_are_fully_redacted(spark):
    (row,) = personal_data.sanitise(
        make_corpus(spark, [(1, "\ufeff +4111 1111 1117 b")])
    ).collect()
    assert (row.text, row.spans) == (
        "\ufeff [PHONE] b",
        [("phone", 2, 17), ("card", 3, 17)],
    )
