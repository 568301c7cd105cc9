import re
from collections import Counter
from hashlib import sha256

import pytest

from skytally.llm.exact_dedup import (
    HashIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.support import LONG_TEXT, EDGE_CASE_DOCS, documents, sort_rows
from tests.support import values


def brute_force(rows: list[tuple]) -> list[tuple]:
    ids_by_text = {}
    for doc_id, text in rows:
        ids_by_text.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(
            doc_id
        )
    expected = []
    for text, ids in ids_by_text.items():
        keep_id = min((doc_id for doc_id in ids if doc_id is not None), default=None)
        digest = sha256(text.encode()).hexdigest()
        expected += [
            (doc_id, keep_id, len(ids), doc_id == keep_id, digest) for doc_id in ids
        ]
    return sort_rows(expected)


def test_edge_case_rows_match_brute_force(spark):
    rows = [
        *EDGE_CASE_DOCS,
        (7, LONG_TEXT.replace(" ", "\x0b\x0c")),
        (8, LONG_TEXT + "."),
        (9, " "),
    ]
    actual = find_exact_duplicates(documents(spark, rows))
    assert values(actual, *actual.columns) == brute_force(rows)


def test_hash_collisions_and_hot_key_match_brute_force(spark, without_broadcasts):
    rows = [(n, "hot  text" if n % 3 == 0 else f"text {n % 100}") for n in range(300)]
    actual = find_exact_duplicates(
        documents(spark, rows), bucket_capacity=2, key_bits=4
    )
    assert values(actual, *actual.columns) == brute_force(rows)


def test_index_splits_only_overflowing_buckets_and_can_be_reloaded(spark, tmp_path):
    HashIndex.build(
        documents(spark, enumerate(map(str, range(99)))), tmp_path, bucket_capacity=4
    )
    index = HashIndex.read(spark, str(tmp_path))
    depth = index.directory.global_depth
    key_bits = index.directory.key_bits
    slots = values(index.directory.slots.rows, "slot", "bucket", "local_depth")
    entries = values(index.entries, "key", "bucket")

    def count_keys(slot: int, prefix_bits: int) -> int:
        return sum(
            key >> key_bits - prefix_bits == slot >> depth - prefix_bits
            for key, _ in entries
        )

    assert [slot for slot, *_ in slots] == list(range(2**depth))
    assert (
        min(local for *_, local in slots) < max(local for *_, local in slots) == depth
    )
    assert all(
        count_keys(slot, local) <= 4 < count_keys(slot, local - 1)
        for slot, _, local in slots
    )
    assert all(slots[key >> key_bits - depth][1] == bucket for key, bucket in entries)
    probe_results = index.probe(documents(spark, [(500, "42"), (501, "unseen")]))
    assert values(probe_results, "doc.doc_id", "keep_id") == [(500, 42), (501, None)]


def test_deduplication_keeps_one_unmodified_row_per_text(spark):
    docs = documents(
        spark, [*EDGE_CASE_DOCS, (4, "One\tsmall text"), (None, "no id at all")]
    )
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(values(deduplicated, "doc_id", "kept")) == Counter(
        (doc_id, "mine") for doc_id in (None, None, -5, 1, 3, 4, 4, 6)
    )


def test_empty_table_has_no_duplicates(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()


def test_rejects_zero_bucket_capacity(spark):
    with pytest.raises(ValueError, match="at least one key"):
        HashIndex.build(documents(spark, []), bucket_capacity=0)
