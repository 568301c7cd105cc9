"""Document scoring with a recurrent language model trained on the corpus itself.

Text is split on ASCII whitespace, with A-Z lowercased and one end token appended. The network in
`gru` predicts units: each frequent word has its own unit, and all other words are bucketed by their
two-character suffix. Within a unit, word probabilities use add-one smoothing, with one extra
pseudocount reserved for out-of-vocabulary words:

    P(word | history) = P(class | history) P(unit | class, history) P(word | unit)

This keeps the model small while covering the full vocabulary, which grows with the corpus.
Training uses every document: each shard trains a replica, and their parameters are averaged.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil, log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    right,
    xxhash64,
)

from skytally.llm.batches import (
    Batches,
    TokenizedTexts,
    lengths_to_offsets,
    slice_batches,
    split_words,
)
from skytally.llm.corpus import texts
from skytally.llm.gru import END, Network, Trainer
from skytally.llm.staging import Stored, attach, materialize

_END_TOKEN = ""
_SUFFIX_LENGTH = 2
_MAX_COMMON_WORD_LENGTH = 24
_MAX_BATCH_SIZE = 256
_MIN_TRAINING_STEPS = 400
# Parameters are quantized to this step so that their average is independent of summation order.
_QUANTIZATION_STEP = 2**-24
_PARTIAL_SCORES_SCHEMA = "doc_id bigint, n_tokens bigint, unit_logs double, common_logs double, rare_words array<string>"


@dataclass(frozen=True)
class TrainingConfig:
    """Network size and training hyperparameters.

    Documents are split across sequential phases in the proportions given by `phases`. Each phase is
    partitioned into shards of about `shard_tokens` tokens, all initialized from the previous
    phase's averaged parameters. Tasks receive the counts of words with a relative frequency of at
    least 1 / `common_words`, which caps that lookup table at `common_words` entries. The remaining
    words are looked up with a join, where they are too rare to be hot keys.
    """

    fan_out: int = 16
    hidden: int = 16
    window: int = 16
    learning_rate: float = 0.01
    phases: tuple[int, ...] = (1, 15)
    shard_tokens: int = 2**20
    common_words: int = 2**21


@dataclass(frozen=True)
class UnitVocabulary:
    """Maps tokens to unit ids: 0 for the end token, then `words`, `endings` and a fallback unit."""

    words: pa.Array
    endings: pa.Array
    masses: np.ndarray

    def of_text(self, tokens: TokenizedTexts) -> np.ndarray:
        """Encode tokens as unit ids, appending the end token to each text."""
        word_ids = (
            pc.index_in(tokens.distinct, value_set=self.words).fill_null(-1).to_numpy()
        )
        suffixes = pc.utf8_slice_codeunits(tokens.distinct, -_SUFFIX_LENGTH)
        suffix_ids = pc.index_in(suffixes, value_set=self.endings).fill_null(
            len(self.endings)
        )
        unit_ids = 1 + np.where(
            word_ids >= 0, word_ids, len(self.words) + suffix_ids.to_numpy()
        )
        return np.insert(
            unit_ids.astype(np.uint16)[tokens.codes], tokens.bounds[1:], END
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. `vocabulary` has a `count` per training `word`, with "" as the end token."""

    vocabulary: Stored
    n_tokens: int
    n_distinct: int
    n_documents: int
    common_from: int
    units: UnitVocabulary
    network: Network


def fit_language_model(
    docs: DataFrame, config: TrainingConfig | None = None
) -> LanguageModel:
    """Count all tokens in `docs` and train for one epoch. Rows are not deduplicated."""
    config = config or TrainingConfig()
    corpus_df = texts(docs)
    counts_df = corpus_df.select("text").mapInArrow(
        _count_words, "word string, count bigint"
    )
    vocabulary = materialize(
        counts_df.groupBy("word").agg(F.sum("count").alias("count")), "vocabulary"
    )
    n_tokens, n_distinct, n_documents = vocabulary.rows.selectExpr(
        "nvl(sum(count), 0)",
        "count(*)",
        f"nvl(sum(count) FILTER (WHERE word = '{_END_TOKEN}'), 0)",
    ).first()
    units = _build_unit_vocabulary(
        vocabulary, n_tokens + n_distinct, n_documents, config.fan_out**2
    )
    network = Network.untrained(units.masses.reshape(config.fan_out, -1), config.hidden)

    hashed_df = corpus_df.select("text", xxhash64("doc_id", "text").alias("draw"))
    n_buckets = sum(config.phases)
    for start, width in zip(lengths_to_offsets(config.phases).tolist(), config.phases):
        phase_df = hashed_df.where(
            pmod("draw", lit(n_buckets)).between(start, start + width - 1)
        )
        network = _train_phase(
            network, units, phase_df, n_tokens * width // n_buckets + 1, config
        )
    min_common_count = ceil(n_tokens / config.common_words)
    return LanguageModel(
        vocabulary, n_tokens, n_distinct, n_documents, min_common_count, units, network
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per input row, with the log10 probability of its full text as `score`.

    The other output columns are `doc_id`, `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens` (training token count) and `base_score` (log10 probability under a unigram model
    with add-one smoothing). A null or empty text is scored as just the end token, and the hidden
    state is carried through texts of any length. Null and duplicate ids are preserved, other input
    columns are ignored, and empty input gives an empty result. A model fitted on an empty corpus
    has no known tokens and a base score of 0.
    """
    is_common = expr(
        f"count >= {model.common_from} AND length(word) <= {_MAX_COMMON_WORD_LENGTH}"
    )
    common_vocab = model.vocabulary.rows.where(is_common).toArrow()
    common_words = common_vocab["word"].combine_chunks()
    log_counts = np.log10(common_vocab["count"].to_numpy() + 1)
    units, network = model.units, model.network

    def score_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield _compute_partial_scores(
                batch, units, network, common_words, log_counts
            )

    partial_scores_df = texts(docs).mapInArrow(score_batches, _PARTIAL_SCORES_SCHEMA)
    partial_scores_df = materialize(
        partial_scores_df.withColumn("row", monotonically_increasing_id()), "drafts"
    ).rows
    rare_scores_df = (
        partial_scores_df.select("row", explode("rare_words").alias("word"))
        .transform(attach, model.vocabulary.where(~is_common), ["word"])
        .groupBy("row")
        .agg(
            count("*").alias("n_found"),
            F.sum(F.log10(col("count") + 1)).alias("rare_logs"),
        )
    )
    log_numerator = expr("common_logs + nvl(rare_logs, 0)") + log10(
        model.n_documents + 1
    )
    log_denominator = log10(model.n_tokens + model.n_distinct + 1)
    n_unknown_ends = int(model.n_documents == 0)
    return partial_scores_df.join(rare_scores_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        expr(
            f"n_tokens - size(rare_words) + nvl(n_found, 0) - {n_unknown_ends} AS n_known"
        ),
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        (log_numerator - col("n_tokens") * log_denominator).alias("base_score"),
        (log_numerator + col("unit_logs")).alias("score"),
    )


def _tokenize_batch(part: pa.RecordBatch) -> TokenizedTexts:
    return split_words(pc.ascii_lower(part["text"]))


def _count_words(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        partial_counts = [pa.table({"word": [_END_TOKEN], "count": [len(batch)]})]
        for tokens in map(_tokenize_batch, slice_batches([batch])):
            partial_counts.append(
                pa.table({"word": tokens.distinct, "count": np.bincount(tokens.codes)})
            )
        by_word = pa.concat_tables(partial_counts).group_by("word", use_threads=False)
        totals = by_word.aggregate([("count", "sum")])
        yield from totals.rename_columns(["word", "count"]).to_batches()


def _build_unit_vocabulary(
    vocabulary: Stored, total_mass: int, n_documents: int, n_units: int
) -> UnitVocabulary:
    """Assign half of the units to the most frequent words and the rest to frequent suffixes."""

    def collect_top_k(masses_df: DataFrame, k: int) -> tuple[list[str], list[int]]:
        rows = masses_df.orderBy(desc("mass"), "word").limit(k).collect()
        return [row.word for row in rows], [row.mass for row in rows]

    smoothed_df = vocabulary.rows.where(col("word") != _END_TOKEN)
    smoothed_df = smoothed_df.selectExpr("word", "count + 1 AS mass")
    short_words_df = smoothed_df.where(length("word") <= _MAX_COMMON_WORD_LENGTH)
    words, word_masses = collect_top_k(short_words_df, n_units // 2 - 1)
    suffixes_df = (
        smoothed_df.where(~col("word").isin(words))
        .groupBy(right("word", lit(_SUFFIX_LENGTH)).alias("word"))
        .agg((F.sum("mass") + 1).alias("mass"))
    )
    suffixes, suffix_masses = collect_top_k(suffixes_df, n_units - len(words) - 2)
    masses = [n_documents + 1, *word_masses, *suffix_masses]
    total = max(total_mass, 1) + len(suffixes) + 1
    masses = np.pad([*masses, total - sum(masses)], (0, n_units - len(masses) - 1))
    return UnitVocabulary(
        pa.array(words, pa.string()), pa.array(suffixes, pa.string()), masses
    )


def _train_phase(
    network: Network,
    units: UnitVocabulary,
    phase_df: DataFrame,
    n_tokens: int,
    config: TrainingConfig,
) -> Network:
    """Train a network replica per shard and average the parameters, weighted by token count."""
    n_shards = ceil(n_tokens / config.shard_tokens)
    tokens_per_shard = ceil(n_tokens / n_shards)
    batch_size = min(
        ceil(tokens_per_shard / config.window / _MIN_TRAINING_STEPS), _MAX_BATCH_SIZE
    )

    def train_shard(batches: Batches) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(
            network, config.window, batch_size, config.learning_rate, tokens_per_shard
        )
        for part in slice_batches(batches):
            trainer.learn(units.of_text(_tokenize_batch(part)))
        if trainer.units_seen:
            quantized = np.rint(trainer.network.parameters / _QUANTIZATION_STEP).astype(
                np.int64
            )
            yield pa.record_batch(
                {"weight": [trainer.units_seen], "quanta": [quantized]}
            )

    averages = (
        phase_df.repartition(n_shards, "draw")
        .sortWithinPartitions("draw")
        .mapInArrow(train_shard, "weight bigint, quanta array<bigint>")
        .selectExpr("weight", "posexplode(quanta) AS (place, value)")
        .groupBy("place")
        .agg(
            expr(
                "double(sum(cast(weight AS decimal(12)) * value)) / sum(weight) AS mean"
            )
        )
        .toArrow()
    )
    if not len(averages):
        return network
    means = averages.sort_by("place")["mean"].to_numpy()
    return replace(network, parameters=np.float32(means * _QUANTIZATION_STEP))


def _compute_partial_scores(
    batch: pa.RecordBatch,
    units: UnitVocabulary,
    network: Network,
    common_words: pa.Array,
    log_counts: np.ndarray,
) -> pa.RecordBatch:
    """Compute the score terms that do not depend on rare-word counts."""
    unit_chunks = []
    lengths = []
    common_logs = []
    rare_words = []
    for tokens in map(_tokenize_batch, slice_batches([batch])):
        vocab_indices = tokens.rows_in(common_words)
        token_log_counts = np.insert(
            np.append(log_counts, 0)[vocab_indices][tokens.codes], tokens.bounds[1:], 0
        )
        rare_positions = np.flatnonzero((vocab_indices < 0)[tokens.codes])
        rare_tokens = tokens.distinct.take(tokens.codes[rare_positions])
        unit_chunks.append(units.of_text(tokens))
        lengths.append(np.diff(tokens.bounds) + 1)
        common_logs.append(
            np.add.reduceat(token_log_counts, lengths_to_offsets(lengths[-1])[:-1])
        )
        rare_words.append(
            pa.ListArray.from_arrays(
                rare_positions.searchsorted(tokens.bounds), rare_tokens
            )
        )
    unit_ids = np.concatenate(unit_chunks)
    offsets = lengths_to_offsets(np.concatenate(lengths))
    log_mass_sums = np.add.reduceat(
        np.log10(np.maximum(units.masses, 1))[unit_ids], offsets[:-1]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets),
            "unit_logs": network.log_likelihoods(unit_ids, offsets) / log(10)
            - log_mass_sums,
            "common_logs": np.concatenate(common_logs),
            "rare_words": pa.concat_arrays(rare_words),
        }
    )
