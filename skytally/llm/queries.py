"""Queries that run each operator with its standard parameters, called as `(spark, data_dir)`.

For operators that produce text or files, the query returns counts and digests of the output, which
are cheap to store and compare between runs. Tokenizer files are loaded from `tokenizer_dir`, which
defaults to the TOKENIZER_DIR environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from skytally.llm.byte_bpe import Vocabulary, compute_round_trip_digests
from skytally.llm.corpus import read_corpus_table
from skytally.llm.decontamination import flag_contaminated
from skytally.llm.exact_dedup import find_exact_duplicates
from skytally.llm.language_id import fit_language_classifier, identify_languages
from skytally.llm.language_model import fit_language_model, score_documents
from skytally.llm.main_text import extract_main_text
from skytally.llm.near_dedup import find_near_duplicates
from skytally.llm.pii import TERM_KIND, sanitise
from skytally.llm.pii_patterns import PII_PATTERNS
from skytally.llm.text_encoder import ReuseLevel
from skytally.llm.token_files import read_token_files, write_token_files
from skytally.session import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
END_ID = 1


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, allowing for word substitutions."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contaminated(_read_documents(spark, data_dir), benchmark)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return find_exact_duplicates(_read_documents(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spans of PII and of terms that disclose it, as `kind:start:end`."""

    def format_spans(spans_sql: str) -> str:
        entries = f"transform({spans_sql}, span -> concat_ws(':', span.kind, span.start, span.end))"
        return f"array_join({entries}, ',')"

    pii_spans_sql = f"filter(spans, span -> span.kind != '{TERM_KIND}')"
    count_exprs = (
        f"bigint(size(filter(spans, span -> span.kind = '{pattern.name}'))) AS n_{pattern.name}"
        for pattern in PII_PATTERNS
    )
    return sanitise(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({format_spans(pii_spans_sql)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
        "sha2(text, 256) AS sanitised_sha256",
    )


def token_file_checksums(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as token files, then read back each document's offset and checksum."""
    token_dir = out_dir or new_scratch_path(spark, "tokens")
    docs = _read_documents(spark, data_dir)
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(
        docs, token_dir, tokenizer_path, END_ID, reuse=ReuseLevel.BARE_WORDS
    )
    tokens = read_token_files(spark, token_dir)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a recurrent language model trained with 1/7 of them held out."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(folds=7)
    scores = score_documents(docs, fit_language_model(docs.where(~held_out)))
    return scores.select("doc_id", held_out, *scores.drop("doc_id").columns)


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning digests of both results."""
    vocabulary = Vocabulary.read(resolve_tokenizer_path(BYTE_RANKS, tokenizer_dir))
    return compute_round_trip_digests(
        _read_documents(spark, data_dir), vocabulary
    ).drop("ids")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its near-duplicate cluster."""
    return find_near_duplicates(_read_documents(spark, data_dir))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained with 1/4 of them held out."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(folds=4)
    predictions = identify_languages(
        docs, fit_language_classifier(docs.where(~held_out))
    )
    return predictions.select("doc_id", held_out, "lang_pred", "score", "rejected")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _is_held_out(folds: int) -> Column:
    """Return whether `doc_id` hashes to the holdout fold (index 2). Null ids are never held out."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % folds).eqNullSafe(2).alias("held_out")
