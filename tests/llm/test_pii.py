"""Tests for PII detection and redaction. All addresses and numbers are synthetic or published examples."""

import hashlib
import re
from random import Random

import pytest

from routeloom.llm.jobs import personal_data_spans
from routeloom.llm.pii import find_personal_data, redact_personal_data
from tests.llm.corpora import documents, with_edge_case_rows
from tests.support import to_multiset, collect_rows

CARD = "4111 1111 1111 1111"
IBAN = "GB82 WEST 1234 5698 7654 32"


def luhn(match: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
    total = sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 13 <= len(digits) <= 19 and total % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= sum(map(str.isdigit, match)) <= 15,
    ),
}


def detect_spans(spark, text: str) -> list[tuple]:
    spans = find_personal_data(documents(spark, [(1, text)])).first()["spans"]
    return [(span.kind, text[span.start : span.end], span.score) for span in spans]


def test_core_spans_match_reference_rules(spark, tmp_path):
    rng = Random(1)
    fragments = [
        *"..@@ -+()_\n🛩é",
        "a",
        "b.c",
        "1",
        "0255",
        "256",
        "1.2.3",
        CARD,
        "+49 30 12345",
    ]
    rows = with_edge_case_rows(
        ["".join(rng.choices(fragments, k=25)) for _ in range(3000)]
    )
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    def build_expected_row(doc_id, text):
        spans = [
            [
                f"{kind}:{m.start()}:{m.end()}"
                for m in re.finditer(pattern, text or "")
                if is_valid(m[0])
            ]
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        ]
        digest = hashlib.sha256(",".join(sum(spans, [])).encode()).hexdigest()
        return doc_id, *map(len, spans), digest

    actual = to_multiset(
        personal_data_spans(spark, str(tmp_path)).drop("spans", "top_score")
    )
    assert sorted(actual.elements(), key=str) == sorted(
        (build_expected_row(*row) for row in rows), key=str
    )
    assert all(sum(row[col_index] for row in actual) > 20 for col_index in range(1, 5))


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (f"pay {CARD}", [("card", CARD, 0.8)]),
        (f"my Visa is {CARD}", [("card", CARD, 1.0)]),
        (f"{CARD} is the invoice", [("card", CARD, 0.6)]),
        ("pay 4111 1111 1111 1112", []),
        (f"to {IBAN}, not {IBAN[:-1]}3", [("iban", IBAN, 0.8)]),
        ("BE68 5390 0754 7034 BIC ABCDBEBB", [("iban", "BE68 5390 0754 7034", 0.8)]),
        ("AT611904300234573201 EUR 5", [("iban", "AT611904300234573201", 0.8)]),
        (
            "ES91 2100 0418 4502 0005 1332.",
            [("iban", "ES91 2100 0418 4502 0005 1332", 0.8)],
        ),
        ("BE68 5390 0754 7035 BIC ABCDBEBB", []),
        ("version 1.2.3.4", [("ip", "1.2.3.4", 0.5)]),
        ("host [2001:db8::8a2e:7334]:443", [("ip", "2001:db8::8a2e:7334", 1.0)]),
        (
            "2001:DB8:0:0:8:800:200C:417A.",
            [("ip", "2001:DB8:0:0:8:800:200C:417A", 0.7)],
        ),
        (
            "10/Oct/2000:13:55:36 00:1a:2b:3c:4d:5e 2001::db8::1 face::add 2001:1:2:3:4:5:6:7:8",
            [],
        ),
        ("SSN: 078-05-1120", [("ssn", "078-05-1120", 0.6)]),
        ("part 078-05-1120, ssn 000-05-1120".replace(",", "," + " " * 30), []),
        ("call 030 1234 5678", [("phone", "030 1234 5678", 0.6)]),
        ("recall 030 1234 5678", []),
        (
            f"+1 (555) 555-0100 {CARD}",
            [("card", CARD, 0.6), ("phone", "+1 (555) 555-0100", 0.6)],
        ),
    ],
)
def test_checksums_validate_matches_and_context_words_adjust_scores(
    spark, text, expected
):
    assert detect_spans(spark, text) == expected


def test_context_window_extends_across_adjacent_matches(spark):
    first, second = "078-05-1120", "219-09-9999"
    expected = {
        f"SSN: {first}, {second}": "SSN: <SSN>, <SSN>",
        "phone 555-123-4567 or 555-987-6543": "phone <PHONE> or <PHONE>",
        # The context window covers 40 code points before a match and 20 after it.
        f"\ufeffé SSN {first}{'🛩' * 25}{second}": f"\ufeffé SSN <SSN>{'🛩' * 25}<SSN>",
        f"\ufeffé SSN {first}{'🛩' * 26}{second}": f"\ufeffé SSN <SSN>{'🛩' * 26}{second}",
        f"{first}{'🛩' * 5}{second} SSN": f"<SSN>{'🛩' * 5}<SSN> SSN",
        f"{first}{'🛩' * 6}{second} SSN": f"{first}{'🛩' * 6}<SSN> SSN",
    }
    redacted_df = redact_personal_data(documents(spark, enumerate(expected)))
    assert [row["text"] for row in collect_rows(redacted_df, "doc_id")] == list(
        expected.values()
    )
    assert detect_spans(spark, f"SSN: {first}, {second}") == [
        ("ssn", first, 0.6),
        ("ssn", second, 0.6),
    ]


def test_redaction_changes_only_pii_spans_and_length_column(spark):
    texts = ["\ufeff🛩 a@b.cd\ufeff é 10.0.0.1 z", "1.2.3.4@b.cd", f"{CARD}a@b.cd!"]
    docs_df = documents(spark, with_edge_case_rows(texts))
    redacted_df = redact_personal_data(docs_df, length_column="n_chars")
    changed_rows = collect_rows(
        redacted_df.where("n_chars IS NOT NULL").distinct(), "doc_id"
    )
    expected = ["\ufeff🛩 <EMAIL>\ufeff é <IP> z", "<EMAIL>", "<CARD>!"]
    assert [(row["text"], row["n_chars"]) for row in changed_rows] == [
        (t, len(t)) for t in expected
    ]
    unchanged_df = docs_df.where(~docs_df.text.isin(texts) | docs_df.text.isNull())
    assert to_multiset(redacted_df.where("n_chars IS NULL")) == to_multiset(
        unchanged_df
    )
    assert redacted_df.columns == docs_df.columns


def test_handles_long_character_runs_and_many_spans_without_truncation(spark):
    long_runs = " ".join(
        ["1" * 300_000, "a" * 300_000, "@", "x@a" + ".b" * 100_000, ""]
    )
    docs_df = documents(spark, [(1, long_runs + "é a@b.cd " * 20_000)])
    assert (
        redact_personal_data(docs_df)
        .first()["text"]
        .endswith("@ <EMAIL> " + "é <EMAIL> " * 20_000)
    )


def test_avoids_python_udfs_and_shuffles_and_handles_empty_input(spark, capsys):
    redact_personal_data(documents(spark, [(1, "a")])).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
    assert find_personal_data(documents(spark, [])).isEmpty()
