"""Tests for anchor-based PII detection against reference regexes. All addresses, numbers and secrets are fake."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtrail.llm.pii import PiiScanner, redact_pii
from rowtrail.llm.pii_parsers import BASE_KINDS
from rowtrail.llm.queries import personal_data
from tests.llm.corpora import (
    document,
    make_edge_case_documents,
    read_parquet_rows,
    table,
)
from tests.support.compare import assert_same_rows


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + pos % 2), 10))
            for pos, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


PII_DEFINITIONS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    *"aZ@.-+ ()%é😀٣\nİ",
    "1",
    "0",
    "255",
    "256",
    "007",
    "1.2.",
    "b.c",
    "4111 1111 1111 1111",
    "+1 555",
    "12345",
]


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_DEFINITIONS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=2000, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_base_kinds_match_reference_with_or_without_other_kinds(text):
    assert PiiScanner(BASE_KINDS).spans(text) == reference_spans(text)
    assert [
        span for span in PiiScanner().spans(text) if span[0] in PII_DEFINITIONS
    ] == reference_spans(text)


@pytest.mark.parametrize(
    "text, redacted",
    [
        ("é 😀 mailto:Ann.Lee@mail.example.org.", "é 😀 mailto:[EMAIL]."),
        ("write to ann [at] example [dot] org now", "write to [SPELLED_EMAIL] now"),
        ("from 2001:db8::8a2e:370 and 192.0.2.7", "from [IPV6] and [IP]"),
        ("ftp://ann:hunter2@localhost/files", "ftp://[URL_LOGIN]@localhost/files"),
        ("Tel: (020) 5550 0199.", "Tel: [LOCAL_PHONE]."),
        ("IBAN GB82 WEST 1234 5698 7654 32 thanks", "IBAN [IBAN] thanks"),
        ("account no. 0012345678, SSN 123-45-6789", "account no. [ACCOUNT], SSN [SSN]"),
        ('{"access_token": "made0up0value"}', '{"access_token": "[SECRET]"}'),
        ("at 12 Invented Oak Street, upstairs", "at [ADDRESS], upstairs"),
        ("at 221B Invented St. or 7 5th Ave", "at [ADDRESS] or [ADDRESS]"),
        (
            "«josé.müller@example.org», a@münchen.example",
            "«[ACCENTED_EMAIL]», [ACCENTED_EMAIL]",
        ),
        (
            "to DE89 3704 0044 0532 0130 00 NOW or GB82WEST12345698765432.",
            "to [BARE_IBAN] NOW or [BARE_IBAN].",
        ),
        (
            "my IBAN is DE89370400440532013000, my phone is 555 0134",
            "my IBAN is [IBAN], my phone is [LOCAL_PHONE]",
        ),
        (
            "(415) 555-0134, 415-555-0134 or 123-45-6789.",
            "[BARE_PHONE], [BARE_PHONE] or [BARE_SSN].",
        ),
        (
            "the password is made0up0, Bearer made0up0value",
            "the password is [SECRET], Bearer [SECRET]",
        ),
        ("+1 555 010 0199@example.org", "[PHONE]"),
        ("2024 4111 1111 1111 1111 12/29", "2024 [RUN_ON_CARD] 12/29"),
        (
            "+1 (555) 010-0199 192.0.2.17 4111111111111111",
            "[RUN_ON_PHONE] [IP] [RUN_ON_CARD]",
        ),
    ],
)
def test_anchors_expand_to_full_pii_spans(text, redacted):
    assert PiiScanner().redact(text) == redacted


@pytest.mark.parametrize(
    "text",
    [
        "at 12:30:45, see std::vector and a::b",
        "IBAN GB00 WEST 1234 5698 7654 32",
        "DE00370400440532013000, DE893704004405320130001 and XDE89370400440532013000",
        "in 2020 they built road 5, on 15-01-2020, part 1-415-555-0134-7, ISBN 978-316-148-4100",
        "the hotel 1234567 took into account 12 points",
        "the secret: patience, and 2 miles down the road",
        "version 4.0. of https://example.org:8080/page @home",
        "1" * 100_000
        + "@" * 50_000
        + ":" * 50_000
        + "+1"
        + "(" * 50_000
        + " token" * 10_000,
    ],
    ids=lambda text: text[:20],
)
def test_no_false_positives_on_pii_like_text(text):
    assert PiiScanner().spans(text) == []


def test_international_phone_number_is_matched_once():
    assert PiiScanner().spans("+1 (415) 555-0134") == [("phone", 0, 17)]


def test_stored_document_counts_and_digests_match_reference(spark, data_folder):
    def build_expected_row(row):
        spans = reference_spans(row["text"] or "")
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (sum(span[0] == kind for span in spans) for kind in PII_DEFINITIONS)
        return (
            row["doc_id"],
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )

    assert_same_rows(
        personal_data(spark, data_folder).drop("spans"),
        map(build_expected_row, read_parquet_rows(data_folder, "documents")),
    )


def test_redaction_keeps_all_rows_and_changes_only_pii_spans(spark):
    docs = table(
        spark,
        "documents",
        [
            *make_edge_case_documents(),
            document(1, "word " * 100_000 + "ann@example.org"),
        ],
    )
    redacted = redact_pii(docs)
    assert redacted.columns == docs.columns and redact_pii(docs.limit(0)).count() == 0
    assert_same_rows(
        redacted,
        [*make_edge_case_documents(), document(1, "word " * 100_000 + "[EMAIL]")],
        ["doc_id", "text"],
    )
