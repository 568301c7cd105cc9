"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

import re
from random import Random

import pytest

from skytally.llm.pii import sanitise
from tests.llm.support import EDGE_CASE_DOCS, documents, sort_rows
from tests.support import collect_rows, values

CARD_NUMBER = "4111 1111 1111 1111"


def digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def passes_luhn(match: str) -> bool:
    reversed_digits = digits(match)[::-1]
    return (
        sum(reversed_digits[::2])
        + sum(sum(divmod(2 * d, 10)) for d in reversed_digits[1::2])
    ) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 14 <= len(digits(m)) <= 19 and passes_luhn(m),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 10 <= len(digits(match)) <= 15),
}


def brute_force(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def extract_spans(row: dict) -> list[tuple]:
    return [(span["kind"], span["start"], span["end"]) for span in row["spans"]]


def test_detected_spans_match_reference_regexes(spark):
    rng = Random(0)
    fragments = [
        *"  ..--+@()aé😀\n07",
        "255",
        "256",
        "1.2.",
        "a@b.c",
        "+1 555 010 0199",
        CARD_NUMBER,
        "_x",
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(400)]
    sanitised_df = sanitise(documents(spark, enumerate(texts)))
    actual = {row["doc_id"]: extract_spans(row) for row in collect_rows(sanitised_df)}
    expected = dict(enumerate(map(brute_force, texts)))
    assert {span[0] for spans in expected.values() for span in spans} == set(RULES)
    assert {
        n: [s for s in spans if s[0] in RULES] for n, spans in actual.items()
    } == expected


def test_generalises_or_redacts_identifying_terms(spark, without_broadcasts):
    padding = " to the" * 30
    texts = [
        "Write to Zyxwell in 94107 at z@mail.example",
        f"z@mail.example is Zyxwell, 94107{padding} ZYXWELL remote",
        f"94107 Zyxwell z@mail.example{padding} remote",
        *["Write to Qandor at q@mail.example"] * 3,
        *(
            f"Write to the mail example z in 941{n + 10}, it is at the door"
            for n in range(30)
        ),
    ]
    sanitised_df = sanitise(documents(spark, enumerate(texts)))
    actual = [text for _, text in values(sanitised_df, "doc_id", "text")]
    assert actual[:4] == [
        "Write to [REMOVED] in 941* at [EMAIL]",
        f"[EMAIL] is [REMOVED], 941*{padding} [REMOVED] [REMOVED]",
        f"941* [REMOVED] [EMAIL]{padding} [REMOVED]",
        "Write to [REMOVED] at [EMAIL]",
    ]
    assert actual[6:] == texts[6:]


def test_masks_rare_terms_for_entity_in_single_document(spark):
    cases = {
        "Write to Qandor at q@mail.example": "Write to [REMOVED] at [EMAIL]",
        "Write to Doorly at 10.0.0.1": "Write to doo* at [IP]",
        "ΝΙΚΟΣ:n@mail.example": "[REMOVED]:[EMAIL]",
        "10.0.0.192b to a192.0.0.1": "[IP][REMOVED] to [REMOVED][IP]",
    }
    clean_texts = [f"Write to door {n} at a19 or 192" for n in range(20)]
    sanitised_df = sanitise(documents(spark, enumerate([*cases, *clean_texts])))
    assert [text for _, text in values(sanitised_df, "doc_id", "text")] == [
        *cases.values(),
        *clean_texts,
    ]


def test_counts_and_masks_terms_at_any_distance(spark):
    padding = " to the" * 500
    cases = {
        f"Zyxwell{padding} z@mail.example": f"[REMOVED]{padding} [EMAIL]",
        f"z@mail.example{padding} Zyxwell": f"[EMAIL]{padding} [REMOVED]",
        "Qandor 10.0.0.2": "[REMOVED] [IP]",
        "10.0.0.1, 10.0.0.2 to Qandor": "[IP], [IP] to [REMOVED]",
        f"Qandor{padding} 10.0.0.2 visitor": f"[REMOVED]{padding} [IP] visitor",
    }
    clean_texts = ["visitor", *(f"to the door {n}" for n in range(30))]
    sanitised_df = sanitise(documents(spark, enumerate([*cases, *clean_texts])))
    assert [text for _, text in values(sanitised_df, "doc_id", "text")] == [
        *cases.values(),
        *clean_texts,
    ]


@pytest.mark.parametrize("terms_are_common", [True, False])
def test_handles_edge_case_rows_overlapping_spans_and_long_tokens(
    spark, terms_are_common
):
    long_token = "1" * 200_000 + "a" * 200_000
    clean_docs = EDGE_CASE_DOCS + [(9, f"é ü {long_token}")] * terms_are_common
    acute, umlaut = "éü" if terms_are_common else ["[REMOVED]"] * 2
    # The card number's digit groups share the long token's prefix, so the prefix is safe to keep.
    expected_token = long_token if terms_are_common else "111*"
    addresses = [f"u{n}@b.example" for n in range(5000)]
    cases = [
        (None, "\ufeff😀 10.0.0.1@b.example!", "\ufeff😀 [EMAIL]!"),
        (4, f"é {CARD_NUMBER}", f"{acute} [CARD]"),
        (4, f"é {CARD_NUMBER}", f"{acute} [CARD]"),
        (7, f"{long_token} @. 1.2.3.4", f"{expected_token} @. [IP]"),
        (8, " ü ".join(addresses), f" {umlaut} ".join(["[EMAIL]"] * 5000)),
    ]
    sanitised_df = sanitise(documents(spark, clean_docs + [case[:2] for case in cases]))
    unchanged = [(doc_id, text or "") for doc_id, text in clean_docs]
    assert values(sanitised_df, "doc_id", "text") == sort_rows(
        unchanged + [case[::2] for case in cases]
    )
    [overlap_row] = collect_rows(
        sanitised_df.where("doc_id IS NULL AND size(spans) > 0")
    )
    assert extract_spans(overlap_row) == [("email", 3, 21), ("ip", 3, 11)]


def test_empty_input_returns_empty_result(spark):
    assert sanitise(documents(spark, [])).isEmpty()
