"""Detect benchmark contamination in training text using spaced seeds (Ma, Tromp and Li, 2002).

A seed is the hash of the tokens selected by a mask such as `###-##` at a given position. A seed
shared by a document and a benchmark item is a hit, which is verified by comparing the surrounding
tokens. Masks skip positions, so they still match passages in which some words were substituted.

Tokens are lowercased alphanumeric runs, so matching ignores case, punctuation and whitespace.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    lower,
    size,
    split,
    struct,
    xxhash64,
)

from skytally.llm.corpus import select_keyed_texts, coalesce_to_empty, exclude_docs
from skytally.llm.staging import Stored, attach, materialize

_SEPARATOR_PATTERN = r"[^a-z\p{L}\p{M}\p{N}]+"
# Items are split into chunks of this many tokens. Hits in the same chunk and on the same
# alignment diagonal are verified together.
_POSITIONS_PER_CHUNK = 32


@dataclass(frozen=True)
class SpacedSeedConfig:
    """Overlap thresholds and the seed masks guaranteed to detect every such overlap.

    An overlap is `window` aligned tokens with at most `substitutions` mismatches. Items shorter
    than the window must match exactly, and items shorter than `shortest_item` are ignored because
    they are too short to indicate contamination.
    """

    masks: tuple[str, ...] = ("###-##", "##-###", "##-#----##")
    window: int = 13
    substitutions: int = 3
    shortest_item: int = 8

    def __post_init__(self) -> None:
        if not min(map(len, self.masks)) <= self.shortest_item <= self.window:
            raise ValueError(
                "The shortest item must fit a mask and be no longer than the window"
            )
        placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for mismatch_positions in combinations(range(self.window), self.substitutions):
            if not any(
                placement.isdisjoint(mismatch_positions) for placement in placements
            ):
                raise ValueError(
                    f"No mask hits a window with substitutions at {mismatch_positions}"
                )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: SpacedSeedConfig | None = None
) -> DataFrame:
    """Return one row per overlapping pair of document and benchmark item (`item_id`, `text`).

    The output columns are `doc`, `item_id`, `substitutions` (the minimum across the pair's
    overlaps), and the zero-based document token range [`first_token`, `end_token`) covering them.
    """
    config = config or SpacedSeedConfig()
    item_key = struct("item_id", xxhash64(coalesce_to_empty("text")).alias("text_hash"))
    items = materialize(
        benchmark.select(item_key.alias("item"), _tokenize(coalesce_to_empty("text")))
        .where(size("tokens") >= config.shortest_item)
        .distinct(),
        "items",
    )
    item_seeds = materialize(
        _generate_seeds(items.rows, "item", config).toDF("item", "offset", "seed"),
        "seeds",
    )

    corpus = select_keyed_texts(docs)
    doc_seeds = _generate_seeds(
        corpus.select("doc", _tokenize(col("text"))), "doc", config
    )
    hits = materialize(
        attach(doc_seeds, item_seeds, ["seed"])
        .selectExpr(
            "doc",
            "item",
            "position - offset shift",
            f"offset div {_POSITIONS_PER_CHUNK} stretch",
        )
        .distinct(),
        "hits",
    )
    candidates = attach(corpus, hits.select("doc"), ["doc"], "left_semi").distinct()
    return (
        _verify_candidate_windows(
            candidates.select("doc", _tokenize(col("text"))), hits, items, config
        )
        .groupBy("doc", "item")
        .agg(
            F.min("substitutions").alias("substitutions"),
            F.min("first_token").alias("first_token"),
            F.max(col("first_token") + col("width")).alias("end_token"),
        )
        .select("doc", "item.item_id", "substitutions", "first_token", "end_token")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SpacedSeedConfig | None = None
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and `substitutions` for each row of `docs`.

    `substitutions` is the minimum across all overlaps, or null for a clean document. Null and empty
    texts never match, and long texts are not truncated. Rows with null or duplicate ids are
    evaluated on their own text, and duplicate benchmark items count once. Other columns are
    ignored. An empty benchmark marks every document clean, and empty input gives an empty result.
    """
    overlap_stats = (
        find_overlaps(docs, benchmark, config)
        .groupBy("doc")
        .agg(count("*").alias("n_items"), F.min("substitutions").alias("substitutions"))
    )
    doc_keys = select_keyed_texts(docs).select("doc")
    return attach(
        doc_keys, materialize(overlap_stats, "findings"), ["doc"], "left"
    ).selectExpr(
        "doc.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "nvl(n_items, 0) AS n_items",
        "substitutions",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SpacedSeedConfig | None = None
) -> DataFrame:
    """Drop rows of `docs` that overlap any benchmark item, leaving the rest unchanged."""
    contaminated = find_overlaps(docs, benchmark, config).select("doc").distinct()
    return exclude_docs(docs, materialize(contaminated, "contaminated"))


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, char in enumerate(mask) if char == "#"]


def _tokenize(text: Column) -> Column:
    return array_remove(split(lower(text), _SEPARATOR_PATTERN), "").alias("tokens")


def _generate_seeds(df: DataFrame, key_col: str, config: SpacedSeedConfig) -> DataFrame:
    """Return the key column, `position` and `seed` for each mask at every position where it fits.

    Codegen compiles the generators into nested loops that share the token hash array.
    """
    mask_lengths = ", ".join(str(len(mask)) for mask in config.masks)
    when_clauses = " ".join(
        f"WHEN {mask_index} THEN xxhash64({mask_index}, "
        + ", ".join(f"hashes[position + {offset}]" for offset in _mask_offsets(mask))
        + ")"
        for mask_index, mask in enumerate(config.masks)
    )
    return (
        df.selectExpr(key_col, "transform(tokens, token -> xxhash64(token)) AS hashes")
        .selectExpr("*", f"posexplode(array({mask_lengths})) AS (mask, length)")
        .where("length <= size(hashes)")
        .selectExpr("*", "explode(sequence(0, size(hashes) - length)) AS position")
        .selectExpr(key_col, "position", f"CASE mask {when_clauses} ELSE 0 END AS seed")
    )


def _verify_candidate_windows(
    candidates: DataFrame, hits: Stored, items: Stored, config: SpacedSeedConfig
) -> DataFrame:
    """Compare tokens in every window that intersects a hit's chunk and return the overlaps."""
    padding = config.window - 1
    candidate_pairs = attach(materialize(candidates, "suspects").rows, hits, ["doc"])
    return (
        attach(candidate_pairs, items.select("item", item_tokens="tokens"), ["item"])
        .selectExpr(
            "*",
            f"int(greatest(stretch * {_POSITIONS_PER_CHUNK} - {padding}, 0, -shift)) AS low",
            f"int(least((stretch + 1) * {_POSITIONS_PER_CHUNK} + {padding}, size(item_tokens), "
            "size(tokens) - shift)) AS high",
            f"least(size(item_tokens), {config.window}) AS width",
        )
        .where("high - low >= width")
        .selectExpr(
            "doc",
            "item",
            "width",
            "low + shift AS origin",
            "slice(tokens, low + shift + 1, high - low) AS found",
            "slice(item_tokens, low + 1, high - low) AS wanted",
        )
        .selectExpr(
            "*", "zip_with(found, wanted, (one, other) -> one = other) AS agree"
        )
        .selectExpr("*", "explode(sequence(0, size(agree) - width)) AS start")
        .selectExpr(
            "doc",
            "item",
            "width",
            "origin + start AS first_token",
            "size(array_remove(slice(agree, start + 1, width), true)) AS substitutions",
        )
        .where(
            f"substitutions <= if(width = {config.window}, {config.substitutions}, 0)"
        )
    )
