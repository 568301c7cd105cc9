from random import Random

import pytest
import regex

from skytally.llm.decontamination import (
    SpacedSeedConfig,
    find_overlaps,
    flag_contaminated,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    documents,
    sort_rows,
    random_words,
)
from tests.support import make_df, values

ITEM_SCHEMA = "item_id bigint, text string"


def brute_force(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    expected = []
    for doc_id, doc_text in docs:
        for item_id, item_text in items:
            doc_words, item_words = (
                regex.findall(r"[\pL\pM\pN]+", text.lower())
                for text in (doc_text, item_text)
            )
            width = min(len(item_words), 13)
            windows = [
                (
                    sum(
                        map(
                            str.__ne__,
                            doc_words[i : i + width],
                            item_words[j : j + width],
                        )
                    ),
                    i,
                )
                for i in range(len(doc_words) - width + 1)
                for j in range(len(item_words) - width + 1)
            ]
            max_mismatches = 3 if width == 13 else 0 if width >= 8 else -1
            if starts := [
                start for mismatches, start in windows if mismatches <= max_mismatches
            ]:
                span = min(starts), max(starts) + width
                expected.append((doc_id, item_id, min(windows)[0], *span))
    return expected


def test_spaced_seed_overlaps_match_brute_force(spark, without_broadcasts):
    rng = Random(0)
    vocabulary = random_words(rng, 6)
    passages = [
        rng.choices(vocabulary, k=length) for length in (5, 8, 12, 13, 14, 40, 90)
    ]
    docs = []
    for doc_id in range(100):
        noise_rate, offset = rng.choice([0, 0.1, 0.25, 0.4]), rng.choice([0, 0, 2, 30])
        excerpt = [
            "x" if rng.random() < noise_rate else word
            for word in rng.choice(passages)[offset:]
        ]
        prefix, suffix = (
            rng.choices(vocabulary, k=rng.choice([0, 9])) for _ in range(2)
        )
        docs.append((doc_id, " ".join([*prefix, *excerpt, *suffix])))
    items = list(enumerate(map(" ".join, passages)))
    actual = find_overlaps(documents(spark, docs), make_df(spark, ITEM_SCHEMA, items))
    expected = brute_force(docs, items)
    assert {substitutions for _, _, substitutions, *_ in expected} == {0, 1, 2, 3}
    assert values(actual, "doc.doc_id", *actual.columns[1:]) == expected


def test_edge_case_rows_in_documents_and_benchmark(spark):
    words = random_words(Random(1), 20)
    passage = " ".join(words)
    near_match = " ".join("x" if n % 4 == 3 else word for n, word in enumerate(words))
    contaminated = [
        (4, f"{LONG_TEXT} {passage}"),
        (None, ",\n".join(words).upper()),
        (7, near_match),
    ]
    items = [
        (1, passage),
        (1, passage),
        (None, passage),
        (2, None),
        (3, ""),
        (4, "small text"),
    ]
    actual = flag_contaminated(
        documents(spark, EDGE_CASE_DOCS + contaminated * 2),
        make_df(spark, ITEM_SCHEMA, items),
    )
    clean = [(doc_id, False, 0, None) for doc_id, _ in EDGE_CASE_DOCS]
    flagged = [(4, True, 2, 0), (None, True, 2, 0), (7, True, 2, 3)]
    assert values(actual, *actual.columns) == sort_rows(clean + flagged * 2)


def test_empty_tables(spark):
    no_items = make_df(spark, ITEM_SCHEMA, [])
    items = make_df(spark, ITEM_SCHEMA, [(1, "a " * 20)])
    actual = flag_contaminated(documents(spark, [(1, "a " * 20)]), no_items)
    assert values(actual, "contaminated") == [(False,)]
    assert flag_contaminated(documents(spark, []), items).isEmpty()


def test_rejects_masks_that_could_miss_an_overlap():
    SpacedSeedConfig(masks=("######",), substitutions=1)
    with pytest.raises(ValueError, match="No mask hits"):
        SpacedSeedConfig(masks=("######",), substitutions=2)
