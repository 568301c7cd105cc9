"""Exact deduplication using an extendible hash index (Fagin et al., 1979) on shared storage.

Each text is keyed by its hash. The index consists of two Parquet tables:

* `directory` maps each slot (the first `global_depth` bits of a key) to a bucket. It doubles in
  size until no slot exceeds capacity. Only overflowing buckets split, so slots may share a bucket.
* `buckets` holds one entry per distinct text. Hash collisions are resolved by chaining.

Records are range-partitioned by bucket, and each task builds its chains by comparing texts byte by
byte. Only texts that share a key are shuffled, and hot keys are pre-aggregated first.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    lower,
    regexp_replace,
    row_number,
    sha2,
    shiftright,
    shiftrightunsigned,
    unhex,
    xxhash64,
)

from skytally.llm.corpus import select_keyed_texts, keep_one_per_group
from skytally.llm.staging import Stored, attach, materialize
from skytally.operators.joins import lookup, union_all
from skytally.session import new_scratch_path

# Matches any whitespace run except a single space, which is already normalised.
_WHITESPACE_PATTERN = r"\x20[\x20\x09-\x0D]+|[\x09-\x0D][\x20\x09-\x0D]*"
_MAX_UNAGGREGATED_DUPLICATES = 32
_BYTES_PER_NUMBER = 8


@dataclass(frozen=True)
class Directory:
    """Slot-to-bucket mapping. Each bucket is identified by its first slot."""

    slots: Stored
    global_depth: int
    key_bits: int

    @classmethod
    def grow(cls, keys: Stored, capacity: int, key_bits: int, path: str) -> "Directory":
        """Build and write the smallest directory with at most `capacity` keys per bucket."""
        depth = (max(keys.count - 1, 0) // capacity).bit_length()
        while True:
            slot_counts = keys.rows.groupBy(_directory_slot(depth, key_bits)).count()
            if slot_counts.where(col("count") > capacity).isEmpty():
                break
            depth += 1
        overflowing_buckets = (
            _explode_prefixes(slot_counts, depth)
            .groupBy("local_depth", "bucket")
            .agg(F.sum("count").alias("load"))
            .where(col("load") > capacity)
        )
        slots = (
            _explode_prefixes(
                keys.rows.sparkSession.range(2**depth).toDF("slot"), depth
            )
            .transform(
                lookup, overflowing_buckets, ["local_depth", "bucket"], "left_anti"
            )
            .groupBy("slot")
            .agg(
                F.min("bucket").alias("bucket"),
                F.min("local_depth").alias("local_depth"),
            )
            .withColumns({"global_depth": lit(depth), "key_bits": lit(key_bits)})
        )
        return cls(materialize(slots, "directory", path), depth, key_bits)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Directory":
        slots = spark.read.parquet(path)
        depth, key_bits = slots.select("global_depth", "key_bits").first()
        column_sizes = dict.fromkeys(slots.columns, 2**depth * _BYTES_PER_NUMBER)
        return cls(Stored(slots, 2**depth, column_sizes), depth, key_bits)

    def route(self, df: DataFrame) -> DataFrame:
        """Add a `bucket` column by looking up each row's `key` in the directory."""
        with_slot = df.select("*", _directory_slot(self.global_depth, self.key_bits))
        return attach(with_slot, self.slots.select("slot", "bucket"), ["slot"]).drop(
            "slot"
        )


@dataclass(frozen=True)
class HashIndex:
    """Index of a corpus's distinct texts, storing the minimum `doc_id` and row count for each."""

    directory: Directory
    entries: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        index_path: str | None = None,
        *,
        bucket_capacity: int = 512,
        key_bits: int = 62,
    ) -> "HashIndex":
        """Index `docs` at a new `index_path`, defaulting to a scratch path on shared storage."""
        if bucket_capacity < 1 or not 1 <= key_bits <= 62:
            raise ValueError(
                "A bucket holds at least one key, and a key has 1 to 62 bits"
            )
        index_path = index_path or new_scratch_path(docs.sparkSession, "hash-index")
        records = _build_hashed_records(docs, key_bits).select(
            "key", "doc.doc_id", "digest", "text"
        )
        keys = materialize(
            _aggregate_duplicates(records.withColumn("copies", lit(1)), "key"), "keys"
        )
        directory = Directory.grow(
            keys, bucket_capacity, key_bits, f"{index_path}/directory"
        )

        chain_window = Window.partitionBy("bucket", "key").orderBy("digest")
        entries = (
            directory.route(_build_insert_records(records, keys))
            .repartitionByRange("bucket")
            .transform(_aggregate_duplicates, "bucket", "key", "text")
            .drop("text")
            .withColumn("link", row_number().over(chain_window))
            .withColumnsRenamed({"doc_id": "keep_id", "copies": "group_size"})
        )
        return cls(
            directory, materialize(entries, "buckets", f"{index_path}/buckets").rows
        )

    @classmethod
    def read(cls, spark: SparkSession, index_path: str) -> "HashIndex":
        directory = Directory.read(spark, f"{index_path}/directory")
        return cls(directory, spark.read.parquet(f"{index_path}/buckets"))

    def probe(self, docs: DataFrame) -> DataFrame:
        """Look up each row and return `doc`, `keep_id`, `group_size` and `text_sha256`.

        The digest resolves key collisions. Unindexed texts get a null `keep_id` and `group_size`.
        """
        probes = self.directory.route(
            _build_hashed_records(docs, self.directory.key_bits).drop("text")
        )
        return lookup(probes, self.entries, ["bucket", "key", "digest"], "left").select(
            "doc", "keep_id", "group_size", lower(F.hex("digest")).alias("text_sha256")
        )


def find_exact_duplicates(
    docs: DataFrame, index_path: str | None = None, **index_options: int
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row of `docs`.

    Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space.
    Null text is treated as empty, and long texts are not truncated. `keep_id` is the minimum
    non-null id in a group. `kept` marks every row with that id, so repeated rows get the same flag
    and all count towards `group_size`. Other columns are ignored, and empty input gives an empty
    result.
    """
    flagged = _mark_duplicates(docs, index_path, **index_options)
    return flagged.select("doc.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame, index_path: str | None = None, **index_options: int
) -> DataFrame:
    """Return exactly one unchanged row per distinct text, keeping the minimum `doc_id`."""
    return keep_one_per_group(
        docs, _mark_duplicates(docs, index_path, **index_options), "text_sha256"
    )


def _mark_duplicates(
    docs: DataFrame, index_path: str | None, **index_options: int
) -> DataFrame:
    matches = HashIndex.build(docs, index_path, **index_options).probe(docs)
    return matches.withColumn("kept", col("doc.doc_id").eqNullSafe(col("keep_id")))


def _build_hashed_records(docs: DataFrame, key_bits: int) -> DataFrame:
    # Wrapping the regex in explode stops Spark from re-evaluating it for each derived column.
    normalised = explode(array(regexp_replace("text", _WHITESPACE_PATTERN, " ")))
    return (
        select_keyed_texts(docs)
        .withColumn("text", normalised)
        .withColumn("key", shiftrightunsigned(xxhash64("text"), 64 - key_bits))
        .withColumn("digest", unhex(sha2("text", 256)))
    )


def _build_insert_records(records: DataFrame, keys: Stored) -> DataFrame:
    """Build the records to insert into buckets. Unique keys need no comparison and omit the text."""
    duplicate_keys = materialize(
        keys.rows.where("copies > 1").selectExpr("key", "copies AS holders"), "shared"
    )
    candidates = materialize(attach(records, duplicate_keys, ["key"]), "contested").rows
    candidates = candidates.withColumn("copies", lit(1).cast("long"))
    is_hot_key = col("holders") > _MAX_UNAGGREGATED_DUPLICATES
    return union_all(
        [
            keys.rows.where("copies = 1"),
            candidates.where(~is_hot_key).drop("holders"),
            _aggregate_duplicates(candidates.where(is_hot_key), "key", "text"),
        ]
    )


def _aggregate_duplicates(records: DataFrame, *keys: str) -> DataFrame:
    return records.groupBy(*keys).agg(
        F.min("doc_id").alias("doc_id"),
        F.sum("copies").alias("copies"),
        F.min("digest").alias("digest"),
    )


def _directory_slot(depth: int, key_bits: int) -> Column:
    return shiftright("key", key_bits - depth).alias("slot")


def _explode_prefixes(slots: DataFrame, global_depth: int) -> DataFrame:
    """Explode each `slot` into one row per `local_depth`, with its `bucket` at that depth."""
    suffix_bits = f"{global_depth} - local_depth"
    with_depth = slots.selectExpr(
        "*", f"explode(sequence(0, {global_depth})) AS local_depth"
    )
    return with_depth.selectExpr(
        "*", f"slot >> ({suffix_bits}) << ({suffix_bits}) AS bucket"
    )
