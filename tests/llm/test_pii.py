"""Tests that PII spans match a reference regex search and masking replaces exactly those spans."""

import hashlib
import random
import re
from collections import Counter

from loanlens.llm.pii import detect_pii, mask_pii
from loanlens.llm.queries import personal_data_spans
from loanlens.sources.tables import read_table
from tests.helpers import collect_by_key
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df, get_executed_plan

# All addresses, numbers and secrets in this file are synthetic test data.
MASKING_CASES = {
    "😀 to ann.lee@mail.example.org, ü 10.0.0.255.": "😀 to [EMAIL], ü [IP].",
    "4111 1111 1111 1111 or 4111 1111 1111 1112": "[CARD] or 4111 1111 1111 1112",
    "call +1 (555) 555-0100﻿ now": "call [PHONE]﻿ now",
    "GB82 WEST 1234 5698 7654 32; GB83WEST12345698765432": "[IBAN]; GB83WEST12345698765432",
    "SSN: 123-45-6789": "SSN: [SSN]",
    "SSN 123-45-6789 and 234-56-7890": "SSN [SSN] and [SSN]",
    "phone: 555-555-0100, 555-555-0101": "phone: [LOCAL_PHONE], [LOCAL_PHONE]",
    "AWS_SECRET_ACCESS_KEY = " + "madeUp0/" * 5: "AWS_SECRET_ACCESS_KEY = [SECRET]",
    "IBAN BE68 5390 0754 7034 BIC X": "IBAN [IBAN] BIC X",
    "part 123-45-6789": "part 123-45-6789",
    "ssn 666-45-6789": "ssn 666-45-6789",
    "(555) 555-0100 is my phone": "[LOCAL_PHONE] is my phone",
    'api_key = "0123456789abcdef01234567"': 'api_key = "[SECRET]"',
    "commit 0123456789abcdef01234567": "commit 0123456789abcdef01234567",
    "x@1.2.3.4.example.org!": "[EMAIL]!",
    "a@b.c_d@e.f": "[EMAIL][EMAIL]",
    "": "",
    None: None,
}


def extract_digits(match):
    return [int(char) for char in match if char in "0123456789"]


def is_luhn_valid(digits):
    return (
        sum(sum(divmod(n * (1 + i % 2), 10)) for i, n in enumerate(digits[::-1])) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda m: 13 <= len(extract_digits(m)) <= 19
        and is_luhn_valid(extract_digits(m)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda m: 9 <= len(extract_digits(m)) <= 15,
    ),
}


def reference_spans(text):
    return tuple(
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


def test_common_pii_types_match_reference_regex_search(spark):
    rng = random.Random(0)
    fragments = [
        *"a_@..+- (é😀",
        "0",
        "12",
        "255",
        "256",
        "0001",
        "1.2.3",
        "4111111111111111",
        "b@c.d",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(3_000)
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(random_texts)]
    actual = Counter(
        (
            row.doc_id,
            tuple(span[:3] for span in row.spans if span.kind in REFERENCE_RULES),
        )
        for row in detect_pii(make_documents_df(spark, rows)).collect()
    )
    assert actual == Counter((doc_id, reference_spans(text)) for doc_id, text in rows)
    assert {kind for _, spans in actual for kind, *_ in spans} == set(REFERENCE_RULES)


def test_masks_pii_with_placeholders(spark):
    docs = make_documents_df(spark, list(enumerate(MASKING_CASES)))
    result = mask_pii(docs)
    assert result.columns == docs.columns and mask_pii(docs.limit(0)).count() == 0
    assert [row.text for row in result.orderBy("doc_id").collect()] == list(
        MASKING_CASES.values()
    )


def test_context_keywords_adjust_confidence_score(spark):
    texts = [
        "version 1.2.3.4",
        "1.2.3.4",
        "Server 1.2.3.4",
        "server" + " " * 50 + "1.2.3.4",
    ]
    spans_df = detect_pii(make_documents_df(spark, list(enumerate(texts)))).orderBy(
        "doc_id"
    )
    assert [row.spans[0].score for row in spans_df.collect()] == [50, 70, 100, 70]


def test_handles_long_character_runs_and_many_spans(spark):
    long_runs = [
        "7" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + "@",
        "+1" + "-" * 300_000,
    ]
    texts = [*long_runs, "é 1.2.3.4" * 30_000, "a@b" + ".c" * 100_000]
    result = mask_pii(make_documents_df(spark, list(enumerate(texts)))).collect()
    assert [row.text for row in sorted(result)] == [
        *long_runs,
        "é [IP]" * 30_000,
        "[EMAIL]",
    ]


def test_job_reports_counts_and_digests_without_python_udf_or_shuffle(spark, small_dir):
    result_df = personal_data_spans(spark, small_dir)
    assert not re.search("Python|Exchange", get_executed_plan(result_df))
    rows_by_id = collect_by_key(result_df, "doc_id")
    for doc in read_table(spark, small_dir, "documents").collect():
        spans, row = reference_spans(doc.text), rows_by_id[doc.doc_id]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = Counter(kind for kind, *_ in spans)
        assert row[1:5] == tuple(counts[kind] for kind in REFERENCE_RULES)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)
