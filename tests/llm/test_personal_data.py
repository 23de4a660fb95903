"""Tests for the PII parsers, checked against regexes. All addresses, numbers and credentials are synthetic."""

import random
import re
from hashlib import sha256

from tests.comparison import to_row_multiset
from tests.llm.corpus import make_documents_df, read_rows
from ticketlake.llm.personal_data import find_personal_data
from ticketlake.llm.queries import BASE_PII_TYPES, personal_data_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

REDACTIONS = {
    "İ é a.b@example.org.": "İ é [EMAIL].",
    "From 10.0.0.255, not 10.0.0.256": "From [IP], not 10.0.0.256",
    "Pay 4111 1111-1111 1111, not 4111111111111112": "Pay [CARD], not 4111111111111112",
    "Call +1 (555) 010-0199 (evenings)": "Call [PHONE] (evenings)",
    "See mailto:a@example.org or tel:555-0199. Hotel:open": "See [CONTACT_URI] or [CONTACT_URI]. Hotel:open",
    "At 2001:db8::8a2e:1 by 12:30:45 in std::face": "At [IPV6] by 12:30:45 in std::face",
    "To 12 Old Mill Road, a 5 mile road": "To [ADDRESS], a 5 mile road",
    "IBAN: GB82 WEST 1234 5698 7654 32 OK": "IBAN: [IBAN] OK",
    "IBAN GB83WEST12345698765432": "IBAN GB83WEST12345698765432",
    "Account no. 12-345678 of account holder 7": "Account no. [ACCOUNT] of account holder 7",
    'api_token = "0a1b2c3d4e5f", a token gesture': 'api_token = "[CREDENTIAL]", a token gesture',
    "ftp://kim:pw@host/a and https://example.org/@kim": "ftp://[CREDENTIAL]@host/a and https://example.org/@kim",
}


def is_valid(pii_type: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if pii_type == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if pii_type == "card":
        luhn_doubled = [2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]]
        return (
            12 <= len(digits) <= 19
            and (sum(digits[::-2]) + sum(luhn_doubled)) % 10 == 0
        )
    return pii_type == "email" or 9 <= len(digits) <= 15


def base_spans(text: str | None) -> list[tuple[str, int, int]]:
    matches = [
        (pii_type, match)
        for pii_type, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    return sorted(
        (
            (pii_type, *match.span())
            for pii_type, match in matches
            if is_valid(pii_type, match[0])
        ),
        key=lambda span: span[1],
    )


def test_base_spans_match_regexes_on_random_text(spark):
    rng = random.Random(0)
    alphabets = [
        ["@", "a", "b.", ".", "-", "+", " ", "é"],
        ["1.", "25.", "256", "0", ".", "7"],
        [*"0123456789 -+(."],
    ]
    texts = [
        "".join(rng.choices(rng.choice(alphabets) + rng.choice(alphabets), k=80))
        for _ in range(4000)
    ]
    rows = sorted(
        find_personal_data(make_documents_df(spark, list(enumerate(texts)))).collect()
    )
    actual = [
        [tuple(span) for span in row.spans if span.kind in BASE_PII_TYPES]
        for row in rows
    ]
    assert {pii_type for spans in actual for pii_type, *_ in spans} == set(
        BASE_PII_TYPES
    )
    assert actual == list(map(base_spans, texts))


def test_redacts_each_pii_type_without_false_positives(spark):
    rows = sorted(
        find_personal_data(
            make_documents_df(spark, list(enumerate(REDACTIONS)))
        ).collect()
    )
    assert [row.redacted for row in rows] == list(REDACTIONS.values())


def test_edge_case_rows_and_anchor_only_texts_are_not_redacted(spark):
    anchors = [
        "@",
        "a@",
        "999.",
        "9",
        "+1",
        ":",
        "iban ",
        "token=",
        "account-",
        "://",
        "road ",
    ]
    rows = [*enumerate(anchor * 50_000 for anchor in anchors), (None, "x"), (None, "x")]
    result_df = find_personal_data(make_documents_df(spark, [*rows, (-1, None)]))
    assert to_row_multiset(result_df, "doc_id", "redacted") == {
        **dict.fromkeys(rows, 1),
        (None, "x"): 2,
        (-1, ""): 1,
    }


def test_corpus_base_spans_match_regexes(spark, corpus_dirs):
    for corpus_dir in corpus_dirs:
        rows = sorted(personal_data_spans(spark, corpus_dir).collect())
        for row, (doc_id, text) in zip(
            rows,
            sorted(read_rows(corpus_dir, "documents", "doc_id", "text")),
            strict=True,
        ):
            expected_spans = [":".join(map(str, span)) for span in base_spans(text)]
            expected_counts = [
                sum(span.startswith(pii_type) for span in expected_spans)
                for pii_type in BASE_PII_TYPES
            ]
            assert row[:6] == (
                doc_id,
                *expected_counts,
                sha256(",".join(expected_spans).encode()).hexdigest(),
            )
            assert [
                span for span in row.spans.split(",") if span in expected_spans
            ] == expected_spans
