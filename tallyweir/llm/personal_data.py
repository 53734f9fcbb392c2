"""Detect and mask personally identifiable information (PII) using anchor expansion.

A single Aho-Corasick pass finds the anchors in a text: at signs, digits, plus signs, URL schemes and keywords that
precede an identifier. A small parser for each PII kind then expands the anchor to a full span and validates it.
"""

import ipaddress
import string
from collections.abc import Callable

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyweir.llm.batches import Kernel, text_or_empty, apply_arrow_kernel

# Base kinds are detected by format alone. Contextual kinds also need a keyword or other marker.
BASE_KINDS = ("email", "ip", "card", "phone")
CONTEXTUAL_KINDS = (
    "masked_email",
    "ipv6",
    "login",
    "handle",
    "local_phone",
    "iban",
    "account",
    "secret",
    "street",
)
ALL_KINDS = BASE_KINDS + CONTEXTUAL_KINDS

# Lowercase anchors for the contextual kinds.
_OBFUSCATED_ATS = ("[at]", "(at)", "{at}")
_OBFUSCATED_DOTS = (
    ".",
    "[dot]",
    "(dot)",
    "{dot}",
    " [dot] ",
    " (dot) ",
    " {dot} ",
    " dot ",
)
_PHONE_KEYWORDS = (
    "tel:",
    "tel.",
    "phone",
    "telephone",
    "telefon",
    "teléfono",
    "téléphone",
    "mobile",
    "fax",
    "sms:",
)
_ACCOUNT_KEYWORDS = (
    "account",
    "acct",
    "konto",
    "kontonummer",
    "cuenta",
    "compte",
    "ssn",
    "passport",
    "customer id",
)
_SECRET_KEYWORDS = (
    "password",
    "passwd",
    "passwort",
    "secret",
    "token",
    "api_key",
    "api-key",
    "apikey",
    "access_key",
)
_STREET_SUFFIXES = (" street", " avenue", " road", " lane", " drive", " boulevard")
_FILLER_WORDS = ("number", "no", "nr", "is")

_DIGITS = frozenset(string.digits)
_LETTERS = frozenset(string.ascii_letters)
_ALPHANUMERIC = _DIGITS | _LETTERS
_DOMAIN_LABEL_CHARS = _ALPHANUMERIC | {"-"}
_LOCAL_PART_CHARS = _ALPHANUMERIC | set("._%+-")
_PHONE_CHARS = _DIGITS | set(" ().-")
_SEPARATORS = frozenset(" \t:#=.")

# A parser takes the text, the anchor's start (`at`) and end (`after`), and the end of the previous candidate of the
# same kind (`floor`). It returns (start, end, is_valid), or None if there is no candidate.
ParseResult = tuple[int, int, bool] | None
Parser = Callable[[str, int, int, int], ParseResult]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start`` and ``end`` of each PII match in the full ``text``.

    Offsets are in code points. Spans are sorted by kind in ``ALL_KINDS`` order, then by start. Within a kind, they
    are the leftmost non-overlapping matches, and a candidate that fails validation is dropped without trying a
    shorter match. Different kinds may overlap, but a contextual span contained in a base span is omitted.

    Null and empty texts have no spans. Runtime is linear in the text length. Duplicate rows are preserved, and
    other columns pass through, except that an existing ``spans`` column is replaced.
    """

    def make_kernel() -> Kernel:
        scanner = PiiScanner()
        return lambda texts: {"spans": scanner(texts)}

    return apply_arrow_kernel(
        docs,
        make_kernel,
        "spans array<struct<kind string, start bigint, end bigint>>",
        text_or_empty(),
    )


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``<EMAIL>``. Overlapping spans share one placeholder.

    Null texts and texts without PII are unchanged. All rows and other columns pass through.
    """

    def make_kernel() -> Kernel:
        scanner = PiiScanner()
        return lambda texts: {
            "text": list(
                map(_mask_spans, texts.to_pylist(), scanner(texts.fill_null("")))
            )
        }

    return apply_arrow_kernel(docs, make_kernel, "text string", col("text"))


class PiiScanner:
    """Finds PII spans in batches of texts."""

    def __init__(self):
        parsers_by_anchor: dict[str, list[tuple[str, Parser]]] = {}
        for kind, parser, anchors in (
            ("email", _parse_email, "@"),
            ("ip", _parse_ipv4, string.digits),
            ("card", _parse_card, string.digits),
            ("phone", _parse_phone, "+"),
            ("masked_email", _parse_obfuscated_email, _OBFUSCATED_ATS),
            ("ipv6", _parse_ipv6, ":"),
            ("login", _parse_url_credentials, ["://"]),
            ("handle", _parse_handle, "@"),
            ("local_phone", _parse_local_phone, _PHONE_KEYWORDS),
            ("iban", _parse_iban, string.digits),
            ("account", _parse_account, _ACCOUNT_KEYWORDS),
            ("secret", _parse_secret, _SECRET_KEYWORDS),
            ("street", _parse_street, _STREET_SUFFIXES),
        ):
            for anchor in anchors:
                parsers_by_anchor.setdefault(anchor, []).append((kind, parser))
        self._anchors = ahocorasick.Automaton()
        for anchor, parsers in parsers_by_anchor.items():
            self._anchors.add_word(anchor, (len(anchor), parsers))
        self._anchors.make_automaton()

    def __call__(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        return list(
            map(self._spans, texts.to_pylist(), pc.ascii_lower(texts).to_pylist())
        )

    def _spans(self, text: str, lowercase_text: str) -> list[tuple[str, int, int]]:
        spans = []
        end_by_kind = dict.fromkeys(ALL_KINDS, 0)
        for last_index, (anchor_length, parsers) in self._anchors.iter(lowercase_text):
            anchor_start = last_index + 1 - anchor_length
            for kind, parse in parsers:
                if anchor_start >= end_by_kind[kind] and (
                    result := parse(
                        text,
                        anchor_start,
                        anchor_start + anchor_length,
                        end_by_kind[kind],
                    )
                ):
                    start, end_by_kind[kind], is_valid = result
                    if is_valid:
                        spans.append((kind, start, end_by_kind[kind]))
        filtered_spans, base_end = [], 0
        for kind, start, end in sorted(
            spans, key=lambda span: (span[1], span[0] in CONTEXTUAL_KINDS)
        ):
            if kind in BASE_KINDS or end > base_end:
                filtered_spans.append((kind, start, end))
            if kind in BASE_KINDS:
                base_end = max(base_end, end)
        return sorted(filtered_spans, key=lambda span: ALL_KINDS.index(span[0]))


def _mask_spans(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    if not spans:
        return text
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += text[cursor:start], f"<{kind.upper()}>"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _scan_forward(
    text: str, at: int, allowed: frozenset | set, max_length: int | None = None
) -> int:
    """Return the end of the run of allowed characters starting at ``at``, limited to ``max_length`` characters."""
    limit = len(text) if max_length is None else min(at + max_length, len(text))
    while at < limit and text[at] in allowed:
        at += 1
    return at


def _scan_backward(text: str, at: int, allowed: frozenset | set, floor: int) -> int:
    """Return the start of the run of allowed characters ending at ``at``, going no further back than ``floor``."""
    while at > floor and text[at - 1] in allowed:
        at -= 1
    return at


def _scan_groups(
    text: str,
    at: int,
    allowed: frozenset,
    delimiters: tuple[str, ...],
    max_groups: int | None = None,
) -> tuple[list, int]:
    """Return the runs of allowed characters from ``at``, separated by single delimiters, and the last run's end."""
    groups, end = [], at
    while (group_end := _scan_forward(text, at, allowed)) > at:
        groups.append(text[at:group_end])
        end = group_end
        if len(groups) == max_groups or not (
            delimiter := next((d for d in delimiters if text.startswith(d, end)), None)
        ):
            break
        at = end + len(delimiter)
    return groups, end


def _find_value_start(text: str, start: int, end: int) -> int | None:
    """Return the start of the value after a keyword, skipping separators and filler words such as "number".

    Return None if the keyword is part of a longer word.
    """
    if text[start - 1 : start].isalpha() or text[end - 1 : end + 1].isalpha():
        return None
    pos = _scan_forward(text, end, _SEPARATORS, 4)
    for _ in range(2):
        if (
            text[pos : (word_end := _scan_forward(text, pos, _LETTERS, 7))].lower()
            in _FILLER_WORDS
        ):
            pos = _scan_forward(text, word_end, _SEPARATORS, 4)
    return pos


def _count_digits(text: str) -> int:
    return sum(map(_DIGITS.__contains__, text))


def _parse_email(text: str, at: int, after: int, floor: int) -> ParseResult:
    start = _scan_backward(text, at, _LOCAL_PART_CHARS, floor)
    labels, end = _scan_groups(text, after, _DOMAIN_LABEL_CHARS, (".",))
    return (start, end, True) if start < at and len(labels) > 1 else None


def _parse_ipv4(text: str, at: int, after: int, floor: int) -> ParseResult:
    octets, end = _scan_groups(text, at, _DIGITS, (".",), 4)
    values = [octet.lstrip("0") for octet in octets]
    return (
        at,
        end,
        len(octets) == 4
        and all(len(value) <= 3 and int(value or "0") <= 255 for value in values),
    )


def _parse_card(text: str, at: int, after: int, floor: int) -> ParseResult:
    groups, end = _scan_groups(text, at, _DIGITS, (" ", "-"))
    digits = "".join(groups)
    luhn_terms = (
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(reversed(digits))
    )
    return at, end, 13 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _parse_phone(text: str, at: int, after: int, floor: int) -> ParseResult:
    if text[after : after + 1] not in _DIGITS:
        return None
    end = _scan_backward(
        text, _scan_forward(text, after, _PHONE_CHARS), _PHONE_CHARS - _DIGITS, after
    )
    return at, end, 9 <= _count_digits(text[after:end]) <= 15


def _parse_obfuscated_email(text: str, at: int, after: int, floor: int) -> ParseResult:
    """Parse an obfuscated email address such as ``name [at] host [dot] org``."""
    local_part_end = at - (text[at - 1 : at] == " ")
    start = _scan_backward(text, local_part_end, _LOCAL_PART_CHARS, floor)
    labels, end = _scan_groups(
        text, after + text.startswith(" ", after), _DOMAIN_LABEL_CHARS, _OBFUSCATED_DOTS
    )
    return (start, end, True) if start < local_part_end and len(labels) > 1 else None


def _parse_ipv6(text: str, at: int, after: int, floor: int) -> ParseResult:
    start = _scan_backward(text, at, _ALPHANUMERIC, floor)
    end = _scan_forward(text, at, _ALPHANUMERIC | {":"})
    if text.count(":", start, end) < 2 or _count_digits(text[start:end]) < 3:
        return start, end, False
    try:
        ipaddress.IPv6Address(text[start:end])
    except ValueError:
        return start, end, False
    return start, end, True


def _parse_url_credentials(text: str, at: int, after: int, floor: int) -> ParseResult:
    """Parse the username and password between a URL's scheme and host."""
    end = _scan_forward(text, after, _LOCAL_PART_CHARS | set(":~!$&*="))
    return (after, end, True) if end > after and text.startswith("@", end) else None


def _parse_handle(text: str, at: int, after: int, floor: int) -> ParseResult:
    """Parse an @mention within a sentence. Matches that start a line or precede a bracket are likely code."""
    end = _scan_forward(text, after, _ALPHANUMERIC | {"_"})
    in_sentence = at >= 2 and text[at - 1] == " " and not text[at - 2].isspace()
    ends_word = text[end : end + 2].lstrip(".,;:!?)")[:1] in ("", " ", "\n")
    return (
        at,
        end,
        in_sentence
        and ends_word
        and 3 <= end - after <= 30
        and text[after] in _LETTERS,
    )


def _parse_local_phone(text: str, at: int, after: int, floor: int) -> ParseResult:
    if (start := _find_value_start(text, at, after)) is None:
        return None
    end = _scan_backward(
        text,
        _scan_forward(text, start + text.startswith("+", start), _PHONE_CHARS),
        _PHONE_CHARS - _DIGITS,
        start,
    )
    return start, end, 7 <= _count_digits(text[start:end]) <= 15


def _parse_iban(text: str, at: int, after: int, floor: int) -> ParseResult:
    """Parse an IBAN and validate its mod-97 checksum.

    The format is a country code, check digits and up to 30 more characters, contiguous or in groups of four.
    """
    start = at - 2
    if (
        start < floor
        or not text[start:at].isupper()
        or _scan_backward(text, at, _ALPHANUMERIC, max(at - 3, 0)) != start
    ):
        return None
    groups, _ = _scan_groups(
        text[start : start + 44], 0, _DIGITS | frozenset(string.ascii_uppercase), (" ",)
    )
    while groups:
        iban = "".join(groups)
        well_formed = (
            15 <= len(iban) <= 34
            and iban[:2].isalpha()
            and all(len(group) == 4 for group in groups[:-1])
        )
        if (
            well_formed
            and int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
            == 1
        ):
            return start, start + len(" ".join(groups)), True
        groups.pop()
    return None


def _parse_account(text: str, at: int, after: int, floor: int) -> ParseResult:
    if (start := _find_value_start(text, at, after)) is None:
        return None
    groups, end = _scan_groups(
        text, _scan_forward(text, start, _LETTERS, 2), _DIGITS, (" ", "-")
    )
    return (start, end, 6 <= sum(map(len, groups)) <= 24) if groups else None


def _parse_secret(text: str, at: int, after: int, floor: int) -> ParseResult:
    """Parse the value assigned to a password or key. Require both letters and digits to avoid matching prose."""
    start = _scan_forward(text, after, set("\"' :="), 6)
    if not set(text[after:start]) & set(":="):
        return None
    end = _scan_backward(
        text,
        _scan_forward(text, start, _ALPHANUMERIC | set("_-+/=.!@#$%^&*")),
        {"."},
        start,
    )
    value_chars = set(text[start:end])
    return (
        start,
        end,
        end - start >= 8
        and bool(value_chars & _DIGITS)
        and bool(value_chars & _LETTERS),
    )


def _parse_street(text: str, at: int, after: int, floor: int) -> ParseResult:
    """Parse a street address: a house number, up to three capitalized words and a suffix such as "Street"."""
    if not text[at + 1].isupper() or text[after : after + 1].isalpha():
        return None
    end = at
    for word_count in range(4):
        start = _scan_backward(text, end, _ALPHANUMERIC, max(floor, end - 24))
        if text[start:end].isdigit():
            return start, after, word_count > 0 and end - start <= 5
        if (
            not text[start:end][:1].isupper()
            or start <= floor
            or text[start - 1] != " "
        ):
            return None
        end = start - 1
    return None
