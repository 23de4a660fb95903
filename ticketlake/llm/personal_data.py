"""Detect and redact personal data (PII) by anchor expansion.

A single Aho-Corasick pass over the text finds every anchor: an at-sign, a digit, a URI scheme or a keyword such as
"IBAN". A small parser then scans outwards from the anchor to the value's boundaries and validates it. Text without
anchors needs only that pass, parsers never rescan consumed text, and no shuffle is required.
"""

import ipaddress
import string
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from ticketlake.llm.staging import select_id_and_text
from ticketlake.llm.texts import split_text_batches

# Spans with the same start offset are sorted in this order.
PII_KINDS = (
    "email",
    "ip",
    "card",
    "phone",
    "contact_uri",
    "ipv6",
    "address",
    "iban",
    "account",
    "credential",
)

# Lowercase keywords that precede a value, and street address suffixes.
CONTACT_SCHEMES = ("mailto:", "tel:", "sms:", "sip:", "skype:")
ACCOUNT_KEYWORDS = (
    "account",
    "acct",
    "customer",
    "passport",
    "routing",
    "ssn",
    "konto",
    "compte",
    "cuenta",
)
ACCOUNT_FILLERS = ("number", "no", "nr", "id")
CREDENTIAL_KEYWORDS = (
    "password",
    "passwd",
    "secret",
    "token",
    "api_key",
    "api-key",
    "apikey",
)
STREET_KEYWORDS = ("street", "avenue", "road", "lane", "boulevard", "drive")

_DIGITS = frozenset(string.digits)
_LETTERS = frozenset(string.ascii_letters)
_ALPHANUMERIC = _DIGITS | _LETTERS
_UPPER_ALPHANUMERIC = _DIGITS | set(string.ascii_uppercase)
_DOMAIN_LABEL_CHARS = _ALPHANUMERIC | set("-")
_MAILBOX_CHARS = _ALPHANUMERIC | set("._%+-")
_CONTACT_CHARS = _MAILBOX_CHARS | set("@")
_USER_INFO_CHARS = _MAILBOX_CHARS | set(":~!$&*=")
_PHONE_CHARS = _DIGITS | set(" ().-")
_IPV6_CHARS = frozenset(string.hexdigits + ":")
_SECRET_CHARS = _ALPHANUMERIC | set("+/_-.~!@#$%^&*")
_KEYWORD_SEPARATORS = frozenset(" .:#=")
_ASSIGNMENT_CHARS = frozenset(" \"':=")

_SLICE_BYTES = 4 * 2**20
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class _ParseResult(NamedTuple):
    """The range consumed by a parser. It is not parsed again, even if the value failed validation."""

    start: int
    end: int
    valid: bool = True


# A parser takes the text, the start and end of its anchor, and the position up to which it has consumed the text.
_Parser = Callable[[str, int, int, int], _ParseResult | None]


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, PII `spans` (kind, start, end) and `redacted` text with spans replaced by `[KIND]`.

    Offsets are in code points and ends are exclusive. Spans of the same kind never overlap; overlapping spans of
    different kinds are redacted together. Null text is treated as empty and has no spans. Rows are processed
    independently, so null and duplicate ids pass through unchanged. Runtime is linear in the text length.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _build_anchor_automaton()
        for batch in split_text_batches(batches, _SLICE_BYTES):
            texts = batch["text"].to_pylist()
            spans = [_find_spans(text, automaton) for text in texts]
            redacted = pa.array(map(_redact, texts, spans), pa.string())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "spans": pa.array(spans, _SPANS_TYPE),
                    "redacted": redacted,
                }
            )

    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long>>, redacted string"
    return select_id_and_text(documents).mapInArrow(scan_batches, schema)


def _build_anchor_automaton() -> ahocorasick.Automaton:
    rules: list[tuple[str, _Parser, tuple[str, ...] | str]] = [
        ("email", _parse_email, "@"),
        ("ip", _parse_ipv4, tuple(f"{digit}." for digit in string.digits)),
        ("card", _parse_card, string.digits),
        ("phone", _parse_phone, tuple(f"+{digit}" for digit in string.digits)),
        ("contact_uri", _parse_contact_uri, CONTACT_SCHEMES),
        ("ipv6", _parse_ipv6, ":"),
        ("address", _parse_street_address, STREET_KEYWORDS),
        ("iban", _parse_iban, ("iban",)),
        ("account", _parse_account_number, ACCOUNT_KEYWORDS),
        ("credential", _parse_secret_assignment, CREDENTIAL_KEYWORDS),
        ("credential", _parse_url_credentials, ("://",)),
    ]
    automaton = ahocorasick.Automaton()
    for kind, parser, anchors in rules:
        for anchor in anchors:
            automaton.add_word(anchor, (kind, parser, len(anchor)))
    automaton.make_automaton()
    return automaton


def _find_spans(text: str, automaton: ahocorasick.Automaton) -> list[Span]:
    # Unlike `str.lower`, this keeps one character per code point, so offsets still match the original text.
    lowercased = text.encode("ascii", "replace").lower().decode()
    consumed_until: dict[str, int] = defaultdict(int)
    spans = []
    for last_index, (kind, parser, length) in automaton.iter(lowercased):
        start = last_index + 1 - length
        floor = consumed_until[kind]
        if start >= floor and (parsed := parser(text, start, last_index + 1, floor)):
            consumed_until[kind] = parsed.end
            if parsed.valid:
                spans.append(Span(kind, parsed.start, parsed.end))
    return sorted(spans, key=lambda span: (span.start, PII_KINDS.index(span.kind)))


def _redact(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _is_char_in(text: str, position: int, allowed: frozenset[str] | str) -> bool:
    return 0 <= position < len(text) and text[position] in allowed


def _scan_right(text: str, position: int, allowed: frozenset[str]) -> int:
    while position < len(text) and text[position] in allowed:
        position += 1
    return position


def _scan_left(
    text: str, position: int, allowed: frozenset[str] | str, floor: int
) -> int:
    while position > floor and text[position - 1] in allowed:
        position -= 1
    return position


def _parse_email(text: str, start: int, end: int, floor: int) -> _ParseResult | None:
    """Parse a local part, an at-sign and a domain of two or more labels."""
    span_start = _scan_left(text, start, _MAILBOX_CHARS, floor)
    span_end = host_end = _scan_right(text, end, _DOMAIN_LABEL_CHARS)
    while _is_char_in(text, span_end, ".") and _is_char_in(
        text, span_end + 1, _DOMAIN_LABEL_CHARS
    ):
        span_end = _scan_right(text, span_end + 1, _DOMAIN_LABEL_CHARS)
    return (
        _ParseResult(span_start, span_end)
        if span_start < start and end < host_end < span_end
        else None
    )


def _parse_ipv4(text: str, start: int, end: int, floor: int) -> _ParseResult | None:
    """Parse four dot-separated octets, valid if none exceeds 255."""
    span_end = end - 1
    for _ in range(3):
        if not (
            _is_char_in(text, span_end, ".")
            and _is_char_in(text, span_end + 1, _DIGITS)
        ):
            return None
        span_end = _scan_right(text, span_end + 1, _DIGITS)
    span_start = _scan_left(text, start, _DIGITS, floor)
    octets = [octet.lstrip("0") for octet in text[span_start:span_end].split(".")]
    return _ParseResult(
        span_start,
        span_end,
        all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets),
    )


def _parse_card(text: str, start: int, end: int, floor: int) -> _ParseResult:
    """Parse digits optionally grouped by single spaces or hyphens, valid with 12 to 19 that pass the Luhn check."""
    end = _scan_right(text, end, _DIGITS)
    while _is_char_in(text, end, " -") and _is_char_in(text, end + 1, _DIGITS):
        end = _scan_right(text, end + 1, _DIGITS)
    digits = text[start:end].replace(" ", "").replace("-", "")
    weighted = (
        sum(divmod(int(digit) * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(digits))
    )
    return _ParseResult(start, end, 12 <= len(digits) <= 19 and sum(weighted) % 10 == 0)


def _parse_phone(text: str, start: int, end: int, floor: int) -> _ParseResult:
    """Parse a phone number from its plus sign to its last digit, valid with 9 to 15 digits."""
    span_end = _scan_left(text, _scan_right(text, end, _PHONE_CHARS), " ().-", end)
    return _ParseResult(
        start,
        span_end,
        9 <= sum(character in _DIGITS for character in text[start:span_end]) <= 15,
    )


def _parse_contact_uri(
    text: str, start: int, end: int, floor: int
) -> _ParseResult | None:
    """Parse a contact URI scheme followed by a handle or number."""
    span_end = _scan_left(text, _scan_right(text, end, _CONTACT_CHARS), ".-", end)
    return (
        _ParseResult(start, span_end)
        if span_end - end >= 3 and not _is_char_in(text, start - 1, _ALPHANUMERIC)
        else None
    )


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> _ParseResult:
    """Parse an IPv6 address that has at least three hexadecimal groups and is not part of a longer word."""
    span_start = _scan_left(text, start, _IPV6_CHARS, floor)
    span_end = _scan_right(text, end, _IPV6_CHARS)
    groups = [group for group in text[span_start:span_end].split(":") if group]
    if (
        len(groups) < 3
        or _is_char_in(text, span_start - 1, _LETTERS)
        or _is_char_in(text, span_end, _LETTERS)
    ):
        return _ParseResult(span_start, span_end, valid=False)
    try:
        ipaddress.IPv6Address(text[span_start:span_end])
    except ipaddress.AddressValueError:
        return _ParseResult(span_start, span_end, valid=False)
    return _ParseResult(span_start, span_end)


def _parse_street_address(
    text: str, start: int, end: int, floor: int
) -> _ParseResult | None:
    """Parse a house number, one to three capitalised words and a street suffix."""
    for word_count in range(4):
        if not _is_char_in(text, start - 1, " ") or _is_char_in(text, end, _LETTERS):
            return None
        word_start = _scan_left(text, start - 1, _ALPHANUMERIC, floor)
        word = text[word_start : start - 1]
        start = word_start
        if word_count and word.isdigit() and len(word) <= 5:
            return _ParseResult(word_start, end)
        if not word.istitle():
            return None
    return None


def _parse_iban(text: str, start: int, end: int, floor: int) -> _ParseResult | None:
    """Parse the fewest groups after the keyword that total 15 to 34 characters and pass the mod-97 check."""
    span_start = position = _scan_right(text, end, _KEYWORD_SEPARATORS)
    iban = ""
    while (
        span_start > end
        and len(iban) < 34
        and _is_char_in(text, position, _UPPER_ALPHANUMERIC)
    ):
        span_end = _scan_right(text, position, _UPPER_ALPHANUMERIC)
        iban += text[position:span_end]
        if 15 <= len(iban) <= 34 and iban[:2].isalpha() and iban[2:4].isdigit():
            if (
                int(
                    "".join(
                        str(int(character, 36)) for character in iban[4:] + iban[:4]
                    )
                )
                % 97
                == 1
            ):
                return _ParseResult(span_start, span_end)
        position = span_end + _is_char_in(text, span_end, " ")
    return None


def _parse_account_number(
    text: str, start: int, end: int, floor: int
) -> _ParseResult | None:
    """Parse an identifier with at least six digits after a keyword, as in "account no. 12-345678"."""
    span_start = _scan_right(text, end, _KEYWORD_SEPARATORS)
    if span_start == end or _is_char_in(text, start - 1, _LETTERS):
        return None
    word_end = _scan_right(text, span_start, _DOMAIN_LABEL_CHARS)
    if text[span_start:word_end].lower() in ACCOUNT_FILLERS:
        span_start = _scan_right(text, word_end, _KEYWORD_SEPARATORS)
    span_end = _scan_left(
        text, _scan_right(text, span_start, _DOMAIN_LABEL_CHARS), "-", span_start
    )
    digit_count = sum(character in _DIGITS for character in text[span_start:span_end])
    return (
        _ParseResult(span_start, span_end)
        if digit_count >= 6 and span_end - span_start <= 34
        else None
    )


def _parse_secret_assignment(
    text: str, start: int, end: int, floor: int
) -> _ParseResult | None:
    """Parse a secret of eight or more characters, not all letters, assigned to a key such as "password"."""
    span_start = _scan_right(text, end, _ASSIGNMENT_CHARS)
    if not set(text[end:span_start]) & set(":="):
        return None
    span_end = _scan_left(
        text, _scan_right(text, span_start, _SECRET_CHARS), ".", span_start
    )
    return (
        _ParseResult(span_start, span_end)
        if span_end - span_start >= 8 and not text[span_start:span_end].isalpha()
        else None
    )


def _parse_url_credentials(
    text: str, start: int, end: int, floor: int
) -> _ParseResult | None:
    """Parse the userinfo between the scheme and the host of a URL."""
    span_end = _scan_right(text, end, _USER_INFO_CHARS)
    return (
        _ParseResult(end, span_end)
        if span_end > end and _is_char_in(text, span_end, "@")
        else None
    )
