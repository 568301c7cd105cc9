"""Nearest-centroid language identification with multiple centroids per language.

Each text is an L2-normalized TF-IDF vector of hashed character 1- to 3-grams. Spherical k-means
fits a few centroids per language, and the highest cosine similarity determines the prediction. A
text is rejected if its similarity is well below the mean for training texts of a similar size.

Document frequencies and mean similarities are computed over all training rows. Only the centroids
are fitted on a sample, of at most `sample_per_language` texts per language.
"""

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, shiftrightunsigned, xxhash64

from skytally.llm.batches import Batches, releasing_memory
from skytally.llm.corpus import (
    DOC_TYPE,
    select_keyed_texts,
    coalesce_to_empty,
    exclude_docs,
)
from skytally.llm.staging import Stored, attach, materialize

UNDETERMINED = "und"
# Together with the feature count, this bounds the size of the model sent to each task.
MAX_CENTROIDS = 1024

_FEATURE_BITS = 16
_NUM_FEATURES = 2**_FEATURE_BITS
_NUM_SIZE_CLASSES = _FEATURE_BITS + 2
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MARK, _LETTER = 1, 2
_LETTER_CODE_POINT_LIMIT = 0x34000
_K_MEANS_ITERATIONS = 8
# A centroid fitted on fewer texts than this overfits, inflating their similarity scores.
_TEXTS_PER_CENTROID = 10


@dataclass(frozen=True)
class Vectorizer:
    """Converts text to a sparse TF-IDF vector. `kinds` flags code points as letters or marks."""

    kinds: np.ndarray
    idf: np.ndarray | None = None

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct feature indices and their counts, empty if the text has no letters."""
        code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
        categories = self.kinds.take(code_points, mode="clip")
        if categories.max() < _LETTER:
            return np.empty(0, np.intp), np.empty(0, np.intp)
        in_word = categories > 0
        keep_mask = np.append(True, in_word[1:] | in_word[:-1])
        code_points = np.maximum(code_points * in_word, ord(" "))[keep_mask]
        unigrams = code_points * _HASH_MULTIPLIER
        bigrams = (unigrams[:-1] + code_points[1:]) * _HASH_MULTIPLIER
        trigrams = (bigrams[:-1] + code_points[2:]) * _HASH_MULTIPLIER
        features = np.concatenate([unigrams, bigrams, trigrams]) >> (32 - _FEATURE_BITS)
        features.sort()
        run_ends = np.append(
            np.flatnonzero(features[1:] != features[:-1]), len(features) - 1
        )
        return features[run_ends].astype(np.intp), run_ends - np.append(
            -1, run_ends[:-1]
        )

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        features, counts = self.count(text)
        weights = (1 + np.log(counts, dtype=np.float32)) * self.idf[features]
        return features, weights / np.sqrt(weights @ weights)


@dataclass(frozen=True)
class LanguageClassifier:
    """Centroid `k` has label `languages[k]` and weight `weights[rows[f], k]` for feature `f`.

    `floors[language][size_class]` is the cosine similarity below which a text is rejected.
    """

    vectorizer: Vectorizer
    languages: tuple[str, ...]
    rows: np.ndarray
    weights: np.ndarray
    floors: dict[str, np.ndarray]

    def classify(self, text: str) -> tuple[str, float, bool, int]:
        """Return the predicted language, cosine similarity, rejection flag and size class."""
        features, weights = self.vectorizer.vector(text)
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0, not len(features), 0
        scores = weights @ self.weights.take(self.rows[features], axis=0)
        nearest = scores.argmax()
        size_class = len(features).bit_length()
        language = self.languages[nearest]
        score = min(round(float(scores[nearest]), 6), 1.0)
        rejected = language in self.floors and score < self.floors[language][size_class]
        return language, score, bool(rejected), size_class


def fit_language_classifier(
    docs: DataFrame,
    *,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    tolerance: float = 0.5,
) -> LanguageClassifier:
    """Fit a classifier on the `text` and `lang` columns, skipping rows with a null `lang`.

    The classifier rejects texts whose cosine similarity is below the training mean by more than the
    fraction `tolerance`. Texts without letters are ignored, and the sample is deduplicated.
    """
    labelled_df = docs.select(
        col("lang").cast("string"), coalesce_to_empty("text").alias("text")
    ).dropna()
    labelled_df = labelled_df.where(col("text").rlike(r"\p{L}"))
    hashed_df = labelled_df.withColumn(
        "draw", shiftrightunsigned(xxhash64("text"), 11) / 2**53
    )
    agg_exprs = (F.count("*").alias("n_docs"), F.min("draw").alias("lowest_draw"))
    language_stats = materialize(hashed_df.groupBy("lang").agg(*agg_exprs), "languages")
    if language_stats.count * centroids_per_language > MAX_CENTROIDS:
        raise ValueError(
            f"{language_stats.count} languages need more than {MAX_CENTROIDS} centroids"
        )

    vectorizer = _fit_vectorizer(labelled_df, language_stats)
    sample_df = attach(hashed_df, language_stats, ["lang"]).where(
        f"draw <= greatest({sample_per_language} / n_docs, lowest_draw)"
    )

    def fit_centroids(group: pa.Table) -> pa.Table:
        sampled_texts = group.sort_by("draw")["text"][:sample_per_language]
        vectors = [vectorizer.vector(text.as_py()) for text in sampled_texts]
        centroids = list(_spherical_k_means(vectors, centroids_per_language))
        labels = pa.repeat(group["lang"][0], len(centroids))
        return pa.table(
            {"lang": labels, "centroid": pa.array(centroids, pa.list_(pa.float32()))}
        )

    by_language = sample_df.select("lang", "draw", "text").distinct().groupBy("lang")
    centroid_table = by_language.applyInArrow(
        fit_centroids, "lang string, centroid array<float>"
    ).toArrow()
    centroid_table = centroid_table.sort_by("lang")
    centroids = (
        centroid_table["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
    )
    # Many features are zero in every centroid, so they all map to row 0.
    nonzero_mask = centroids.any(axis=0)
    weights = np.ascontiguousarray(np.pad(centroids.T[nonzero_mask], ((1, 0), (0, 0))))
    row_indices = (nonzero_mask.cumsum() * nonzero_mask).astype(np.int32)
    classifier = LanguageClassifier(
        vectorizer, tuple(centroid_table["lang"].to_pylist()), row_indices, weights, {}
    )
    return replace(
        classifier, floors=_fit_rejection_thresholds(labelled_df, classifier, tolerance)
    )


def identify_languages(docs: DataFrame, classifier: LanguageClassifier) -> DataFrame:
    """Return `doc_id`, `lang_pred`, the cosine similarity `score` and `rejected` for each row.

    Predictions use only the text, without truncation. A text that is null or has no letters is
    labelled `und`, scored 0 and rejected. Any other text gets its nearest language even if it is
    rejected, with ties broken by language name; if the classifier had no training data, it is `und`
    but not rejected. Null and duplicate ids are preserved, other columns are ignored, and empty
    input gives an empty result.
    """
    return _classify_documents(docs, classifier).select(
        "doc.doc_id", "lang_pred", "score", "rejected"
    )


def drop_unidentified(docs: DataFrame, classifier: LanguageClassifier) -> DataFrame:
    """Filter out the rows that the classifier rejects, leaving the others unchanged."""
    rejected_df = _classify_documents(docs, classifier).where("rejected").select("doc")
    return exclude_docs(docs, materialize(rejected_df, "unidentified"))


@cache
def _build_char_category_table() -> np.ndarray:
    categories = (
        unicodedata.category(chr(code))[0] for code in range(_LETTER_CODE_POINT_LIMIT)
    )
    return np.uint8(
        [{"M": _MARK, "L": _LETTER}.get(category, 0) for category in categories]
    )


def _fit_vectorizer(labelled_df: DataFrame, language_stats: Stored) -> Vectorizer:
    vectorizer = Vectorizer(_build_char_category_table())

    @releasing_memory
    def count_doc_freqs(batches: Batches) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_NUM_FEATURES, np.int64)
        for batch in batches:
            for text in batch["text"]:
                doc_freqs[vectorizer.count(text.as_py())[0]] += 1
        features = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"feature": features, "n_docs": doc_freqs[features]})

    partial_counts_df = labelled_df.select("text").mapInArrow(
        count_doc_freqs, "feature bigint, n_docs bigint"
    )
    total_counts = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("n_docs").alias("n_docs"))
        .toArrow()
    )
    doc_freqs = np.zeros(_NUM_FEATURES)
    doc_freqs[total_counts["feature"].to_numpy()] = total_counts["n_docs"].to_numpy()
    n_docs = sum(row.n_docs for row in language_stats.rows.collect())
    return replace(
        vectorizer, idf=np.float32(1 + np.log((1 + n_docs) / (1 + doc_freqs)))
    )


def _spherical_k_means(
    vectors: list[tuple[np.ndarray, np.ndarray]], k: int
) -> np.ndarray:
    """Fit up to `k` unit-length centroids. Expects sparse unit vectors in random order."""
    vectors = [vector for vector in vectors if len(vector[0])]
    k = max(min(k, len(vectors) // _TEXTS_PER_CENTROID), 1)
    assignments = np.arange(len(vectors)) % k
    for _ in range(_K_MEANS_ITERATIONS):
        sums = np.zeros((k, _NUM_FEATURES), np.float32)
        for cluster, (features, weights) in zip(assignments, vectors):
            sums[cluster][features] += weights
        sums = sums[sums.any(axis=1)]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        assignments = [
            (centroids[:, features] @ weights).argmax() for features, weights in vectors
        ]
    return centroids


def _fit_rejection_thresholds(
    labelled_df: DataFrame, classifier: LanguageClassifier, tolerance: float
) -> dict:
    """Fit a threshold per language and size class, since short texts score low on every centroid.

    Thresholds are lowered for languages with few texts, whose scores are inflated by overfitting.
    """
    mean_score = avg(col("score").cast("decimal(7, 6)")).cast("double")
    score_stats = (
        _classify_documents(labelled_df.withColumn("doc_id", lit(0)), classifier)
        .groupBy("lang_pred", "size_class")
        .agg(mean_score.alias("cosine"), F.count("*").alias("n_docs"))
        .collect()
    )
    n_docs, curves = Counter(), {}
    for row in score_stats:
        n_docs[row.lang_pred] += row.n_docs
    for language, size_class, cosine, _ in sorted(score_stats):
        shrinkage = n_docs[language] / (n_docs[language] + _TEXTS_PER_CENTROID)
        curves.setdefault(language, []).append(
            (size_class, shrinkage * cosine * (1 - tolerance))
        )
    return {
        lang: np.interp(range(_NUM_SIZE_CLASSES), *zip(*curve))
        for lang, curve in curves.items()
    }


def _classify_documents(docs: DataFrame, classifier: LanguageClassifier) -> DataFrame:
    @releasing_memory
    def classify_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            columns = zip(
                *(classifier.classify(text.as_py()) for text in batch["text"])
            )
            column_names = ["doc", "lang_pred", "score", "rejected", "size_class"]
            yield pa.record_batch([batch["doc"], *map(pa.array, columns)], column_names)

    schema = f"doc {DOC_TYPE}, lang_pred string, score double, rejected boolean, size_class bigint"
    return select_keyed_texts(docs).mapInArrow(classify_batches, schema)
