"""Tests that PII detection matches reference regexes. All addresses, numbers and secrets are synthetic."""

import hashlib
import re
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyweir.llm import queries
from tallyweir.llm.personal_data import (
    BASE_KINDS,
    PiiScanner,
    find_personal_data,
    mask_personal_data,
)
from tests.llm.support import (
    make_document_rows,
    documents,
    create_edge_case_documents_df,
    make_edge_case_rows,
)
from tests.support import to_multiset, read_records


def is_card_number(text: str) -> bool:
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", text))]
    luhn_sum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(re.findall("[0-9]", text)) <= 15,
    ),
}
TEXT_FRAGMENTS = st.sampled_from(
    [
        *"@.+- ()a0é٣:/",
        "1.2",
        "255",
        "256",
        "007",
        "b.c",
        "x@y.z",
        "4111 1111 1111 1111",
        "+1 555",
        "12345",
        "🙂",
    ]
    + ["tel:", "://", "[at]", "token=", " Street", "GB82", "account "]
)


def matches(text: str) -> list[tuple]:
    candidates = (
        (kind, match)
        for kind, (pattern, _) in PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span())
        for kind, match in candidates
        if PII_PATTERNS[kind][1](match[0])
    ]


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(st.lists(TEXT_FRAGMENTS, min_size=4, max_size=30).map("".join))
def test_base_spans_match_reference_regexes(text):
    (spans,) = PiiScanner()(pa.array([text]))
    assert [span for span in spans if span[0] in BASE_KINDS] == matches(text)
    assert all(0 <= start < end <= len(text) for _, start, end in spans)


def test_personal_data_query_hashes_base_spans(spark, sample_dir):
    rows_by_doc_id = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, sample_dir).collect()
    }
    for document in read_records(sample_dir, "documents"):
        row, spans = rows_by_doc_id.pop(document["doc_id"]), matches(document["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row.base_sha256 == hashlib.sha256(
            serialized_spans.encode()
        ).hexdigest() and row.spans.startswith(serialized_spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in BASE_KINDS
        )
        assert re.search("[0-9@]", document["text"]) or not row.spans
    assert not rows_by_doc_id


def test_masks_contextual_pii_without_false_positives(spark):
    cases = {
        "🙂 mail a.b@mail.example, or ann [at] mail [dot] example.": "🙂 mail <EMAIL>, or <MASKED_EMAIL>.",
        "from 192.0.2.1 and 2001:db8::8a2e:370:7334.": "from <IP> and <IPV6>.",
        "ftp://ann:pw@files.example/x by @ann_1, ok": "ftp://<LOGIN>/x by <HANDLE>, ok",
        "Phone: (020) 555-0100. tel:+1 202 555 0100": "Phone: <LOCAL_PHONE>. tel:<PHONE>",
        "IBAN GB82 WEST 1234 5698 7654 32 ASAP, account no. 12-345678": "IBAN <IBAN> ASAP, account no. <ACCOUNT>",
        'API_TOKEN = "made0up1for2tests" at 12 Old Mill Road': 'API_TOKEN = "<SECRET>" at <STREET>',
        "account 4111-1111-1111-1111": "account <CARD>",
    }
    non_pii_texts = [
        "at 10:30:15, std::vector",
        "1.2.3 and 256.1.1.1",
        "4111 1111 1111 1112",
        "the token is 12345678",
    ]
    non_pii_texts += [
        "@decorator\nx = a @ b",
        "accounts 12345678, microphone 1234567",
        "3 miles down the road",
        "Wall Street",
    ]
    masked_df = mask_personal_data(documents(spark, [*cases, *non_pii_texts]))
    assert [row.text for row in masked_df.collect()] == [
        *cases.values(),
        *non_pii_texts,
    ]


@pytest.mark.parametrize(
    "unit",
    [
        "1",
        "1 ",
        "1.",
        "a@",
        "+1",
        ":",
        "a:",
        "A1 ",
        "token=",
        "tel:1",
        "://a",
        "[at]a.",
    ],
)
def test_scanner_runs_in_linear_time(unit):
    start_time = time.process_time()
    PiiScanner()(pa.array([unit * 50_000]))
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = make_edge_case_rows()
    docs_df = create_edge_case_documents_df(spark, rows)
    assert to_multiset(
        mask_personal_data(docs_df).select("doc_id", "text", "spans")
    ) == to_multiset(docs_df.select("doc_id", "text", "spans"))
    long_text = rows[10][1]
    actual = find_personal_data(
        create_edge_case_documents_df(
            spark, rows + make_document_rows({99: f"{long_text} a@b.example"})
        )
    ).collect()
    assert [row.spans for row in actual] == [[]] * len(rows) + [
        [("email", len(long_text) + 1, len(long_text) + 12)]
    ]
    assert find_personal_data(documents(spark, [])).isEmpty()
