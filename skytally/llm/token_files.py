"""Read and write a corpus as binary files of token ids, ordered by `doc_id`.

The output directory contains:

* `ids/`: one file in the `planes` format per shard (a range of documents);
* `documents/`: a Parquet index with the `file`, `offset` and `n_tokens` of every document;
* `shards/`: a Parquet index with each file's starting offset in the corpus.

Each task attempt writes a uniquely named file, and Spark commits the index rows of only one
attempt. Executor loss may leave orphaned files, but they are never read. The directory must also
be accessible to PyArrow: a shared mount, HDFS, S3 or GCS.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64
from tokenizers import Tokenizer

from skytally.files import FileSystemClient
from skytally.llm.batches import Batches, cache_per_worker, slice_batches
from skytally.llm.corpus import texts
from skytally.llm.planes import Layout, PlaneReader, PlaneWriter
from skytally.llm.text_encoder import ReuseLevel, TextEncoder
from skytally.operators.joins import lookup

_DOCUMENTS_SCHEMA = "doc_id bigint, file string, offset bigint, n_tokens bigint"
_SHARDS_SCHEMA = "file string, n_ids bigint, first_id bigint"
_IDS_PER_READ = 2**21


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    eos_id: int,
    *,
    reuse: ReuseLevel = ReuseLevel.NOTHING,
    special_as_text: bool = False,
    block_ids: int = Layout.block_ids,
    plane_bits: int = Layout.plane_bits,
) -> None:
    """Tokenize each document, append `eos_id`, and write the token ids to a new `output_dir`.

    `reuse` specifies which encodings are safe to cache for this tokenizer. With `special_as_text`,
    special tokens in the input are encoded as plain text.

    Null or empty text produces only the EOS token, and long text spans multiple chunks. Null
    document ids sort last, ties are broken by text hash, and duplicate rows are preserved. Other
    columns are ignored, and empty input produces an empty index.
    """
    spark = docs.sparkSession
    ids_uri = _resolve_ids_uri(spark, output_dir)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    max_token_id = max(eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    layout = Layout(block_ids, 2 if max_token_id < 2**16 else 4, plane_bits)
    get_encoder = cache_per_worker(
        spark, partial(TextEncoder, tokenizer_json, reuse, special_as_text)
    )

    def write_shard(batches: Batches) -> Iterator[pa.RecordBatch]:
        sliced_batches = slice_batches(batches)
        if (first_batch := next(sliced_batches, None)) is None:
            return
        fs, root = FileSystem.from_uri(ids_uri)
        fs.create_dir(root)
        filename = f"{TaskContext.get().partitionId():010d}-{uuid.uuid4().hex}.planes"
        with fs.open_output_stream(f"{root}/{filename}") as stream:
            writer = PlaneWriter(stream, layout)
            for batch in chain([first_batch], sliced_batches):
                token_ids = get_encoder().encode(batch["text"])
                bounds = token_ids.offsets.to_numpy().astype(np.int64)
                offsets = writer.n_ids + bounds + np.arange(len(bounds))
                writer.append(
                    np.insert(token_ids.values.to_numpy(), bounds[1:], eos_id)
                )
                columns = [
                    batch["doc_id"],
                    [filename] * len(batch),
                    offsets[:-1],
                    np.diff(offsets),
                ]
                yield pa.record_batch(columns, ["doc_id", "file", "offset", "n_tokens"])
            writer.finish()

    sort_keys = (asc_nulls_last("doc_id"), xxhash64("text"))
    sorted_docs = (
        texts(docs).repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    )
    sorted_docs.mapInArrow(write_shard, _DOCUMENTS_SCHEMA).write.parquet(
        f"{output_dir}/documents"
    )

    # File names sort in shard order, and the unpartitioned window has only one row per file.
    shard_sizes = (
        _index(spark, output_dir).groupBy("file").agg(F.sum("n_tokens").alias("n_ids"))
    )
    shard_offset = F.sum("n_ids").over(Window.orderBy("file")) - col("n_ids")
    shard_sizes.withColumn("first_id", shard_offset).write.parquet(
        f"{output_dir}/shards"
    )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's `doc_id`, `start` offset in the corpus, `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers, including the EOS token.
    """
    ids_uri = _resolve_ids_uri(spark, input_dir)

    def read_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(ids_uri)
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for (filename, _), group in groupby(entries, itemgetter("file", "stretch")):
            with fs.open_input_file(f"{root}/{filename}") as file:
                reader = PlaneReader(file)
                records = [
                    entry
                    | {"ids": reader.read(entry["offset"], entry["n_tokens"]).tobytes()}
                    for entry in group
                ]
            int_fields = dict.fromkeys(["doc_id", "start", "n_tokens"], pa.int64())
            yield pa.RecordBatch.from_pylist(
                records, pa.schema(int_fields | {"ids": pa.binary()})
            )

    shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{input_dir}/shards")
    return (
        lookup(_index(spark, input_dir), shards, ["file"])
        .selectExpr(
            "*", "first_id + offset AS start", f"offset div {_IDS_PER_READ} AS stretch"
        )
        .select("doc_id", "start", "n_tokens", "file", "offset", "stretch")
        .repartition(max(shards.count(), 1), "file", "stretch")
        .sortWithinPartitions("start")
        .mapInArrow(
            read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )
    )


def _index(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(_DOCUMENTS_SCHEMA).parquet(f"{base_dir}/documents")


def _resolve_ids_uri(spark: SparkSession, base_dir: str) -> str:
    path = f"{base_dir}/ids"
    return FileSystemClient(spark, path).uri(path).replace("s3a://", "s3://", 1)
