"""From raw documents to token ids: identify, deduplicate, decontaminate and encode.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. It
consumes the previous stage's output, and every stage except the last preserves the input schema.
The stages share executors, so those that run Python configure a small Arrow batch size.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from skytally.llm.batches import configure_arrow_batch_size
from skytally.llm.byte_bpe import Vocabulary, compute_round_trip_digests
from skytally.llm.corpus import repartition_if_small, read_corpus_table
from skytally.llm.decontamination import drop_contaminated
from skytally.llm.exact_dedup import drop_exact_duplicates
from skytally.llm.language_id import drop_unidentified, fit_language_classifier
from skytally.llm.near_dedup import drop_near_duplicates
from skytally.llm.queries import BYTE_RANKS, resolve_tokenizer_path
from skytally.llm.staging import materialize
from skytally.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled rows and drop documents it cannot identify.

    Also drops texts that are null, empty or have no letters. Unlabelled rows are classified too.
    """
    configure_arrow_batch_size(spark)
    return drop_unidentified(docs, fit_language_classifier(docs))


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per cluster. Texts with no words are kept."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids per row (none for null text), with digests of the ids and decoded text."""
    configure_arrow_batch_size(spark)
    return compute_round_trip_digests(
        docs, Vocabulary.read(resolve_tokenizer_path(BYTE_RANKS))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_distinct_texts),
    ("near_dedup", keep_one_of_similar_texts),
    ("decontamination", keep_uncontaminated),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`, writing each result to the shared directory as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        materialized_df = materialize(stage(spark, docs, sf_dir), name).rows
        docs = repartition_if_small(materialized_df)
    return materialized_df


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
