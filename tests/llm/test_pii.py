"""All addresses and numbers in these tests are synthetic or are published examples."""

import hashlib
import random
import re

from tests.builders import make_df, rows
from tests.llm.corpora import EDGE_CASE_DOCS, documents, sort_rows, collect_results
from trafficsift.llm.pii import detect_pii
from trafficsift.llm.queries import personal_data


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_luhn_valid(text):
    terms = (
        d if i % 2 == 0 else 2 * d - 9 * (d > 4)
        for i, d in enumerate(extract_digits(text)[::-1])
    )
    return sum(terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda s: max(map(int, s.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda s: 12 <= len(extract_digits(s)) <= 19 and is_luhn_valid(s),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 9 <= len(extract_digits(s)) <= 15),
}


def find_pii_reference(text):
    spans = [
        (match.start(), rule_index, f"{pii_type}:{match.start()}:{match.end()}")
        for rule_index, (pii_type, (pattern, is_valid)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    counts = [sum(span[1] == rule_index for span in spans) for rule_index in range(4)]
    return counts, [span[2] for span in sorted(spans)]


def test_linear_time_patterns_match_reference_patterns(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        *"@@..--  ++()_a😀\n٣",
        "b.c",
        "0",
        "1.2",
        "255",
        "256",
        "0007",
        "4111",
        "5555",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(6000)]
    docs_df = make_df(spark, enumerate(texts), "doc_id long, text string")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    actual = rows(personal_data(spark, str(tmp_path)))
    for text, (_, *counts, digest, spans) in zip(texts, actual, strict=True):
        expected_counts, expected_spans = find_pii_reference(text)
        assert counts == expected_counts and set(expected_spans) <= set(
            spans.split(",")
        )
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
    assert all(sum(row[column] for row in actual) > 10 for column in range(1, 5))


def test_masking_and_scores_depend_on_checksums_and_context(spark):
    cases = {
        "é 4111 1111 1111 1111, 4111 1111 1111 1112": (
            "é <card>, 4111 1111 1111 1112",
            [0.8],
        ),
        "Visa 4111111111111111": ("Visa <card>", [1.0]),
        "version 1.2.3.4": ("version <ip>", [0.5]),
        "GB82 WEST 1234 5698 7654 32": ("<iban>", [0.85]),
        "GB82WEST12345698765433": ("GB82WEST12345698765433", []),
        "IBAN BE68 5390 0754 7034 BIC X": ("IBAN <iban> BIC X", [1.0]),
        "SSN: 219-09-9999": ("SSN: <ssn>", [0.75]),
        "item 219-09-9999": ("item 219-09-9999", []),
        "call (202) 555-0143.": ("call <local_phone>.", [0.75]),
        "call +1 (202) 555-0143.": ("call <phone>.", [1.0]),
        "at 12:30:45 from 2001:db8::7": ("at 12:30:45 from <ipv6>", [0.6]),
        "a@10.0.0.1 and b@example.com": ("<email> and <email>", [0.9, 0.75, 0.9]),
    }
    pii_df = detect_pii(documents(spark, enumerate(cases)))
    for text, masked, spans in collect_results(pii_df, "text", "masked", "pii_spans"):
        assert (masked, [span["score"] for span in spans]) == cases[text]


def test_handles_edge_case_and_very_long_texts(spark):
    repetitive_texts = [
        fragment * 300_000 for fragment in ("a", "1", "1 ", "a@", "+1 x", "AB12", "ff:")
    ]
    clean_docs = [*EDGE_CASE_DOCS, *enumerate(repetitive_texts)]
    pii_docs = [
        (50, f"{'a' * 300_000} x@example.com"),
        (51, "é x@example.com " * 30_000),
    ]
    pii_df = detect_pii(documents(spark, clean_docs + pii_docs))
    masked_docs = [
        (doc_id, text.replace("x@example.com", "<email>")) for doc_id, text in pii_docs
    ]
    assert collect_results(pii_df, "doc_id", "masked") == sort_rows(
        clean_docs + masked_docs
    )
