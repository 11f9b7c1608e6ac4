"""Language identification using a nearest-centroid classifier.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Spherical
k-means fits several centroids per language to cover different scripts, genres or spellings. A text
is rejected if it is much farther from the nearest centroid than is typical for its length.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    create_map,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    shiftrightunsigned,
    sort_array,
    stddev_pop,
    struct,
    xxhash64,
)

from cupel.frames import collect_bounded
from cupel.functions.columns import column
from cupel.llm.characters import code_points, lower_case, members
from cupel.llm.workers import (
    prepare_session,
    iter_text_batches,
    text_or_empty,
    text_udf,
)

UNDETERMINED = "und"
FEATURE_BITS = 14
NUM_FEATURES = 1 << FEATURE_BITS
MAX_NGRAM_SIZE = 3

_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_NUM_LENGTH_CLASSES = 40
_PREDICTION_TYPE = (
    "struct<lang_pred: string, score: double, rejected: boolean, length_class: int>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training the language classifier.

    ``sample_per_language`` caps the number of distinct texts used to fit a language's centroids.
    Document frequencies and rejection thresholds are computed from all labelled texts. A text is
    rejected if its cosine similarity is both ``deviations`` standard deviations below the mean for
    its language and length and below ``min_share`` of that mean. Having more labels than
    ``max_languages`` raises an error, which limits the size of the broadcast model.
    """

    centroids_per_language: int = 4
    sample_per_language: int = 1000
    iterations: int = 10
    deviations: float = 4.0
    min_share: float = 0.5
    max_languages: int = 500


@cache
def _letter_codes() -> np.ndarray:
    return np.where(members(r"[\p{L}\p{M}]"), lower_case(), np.uint32(ord(" ")))


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed n-gram feature indices and counts. Word separators collapse to one space."""
    raw_codes = code_points(f" {text} ")
    if not any(map(str.isalpha, text)):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    codes = _letter_codes().take(raw_codes)
    in_word = codes != ord(" ")
    codes = codes[np.concatenate(([True], in_word[1:] | in_word[:-1]))]
    hashes = [codes * _GOLDEN_RATIO]
    for offset in range(1, MAX_NGRAM_SIZE):
        prefix_hashes = hashes[-1][:-1]
        hashes.append(
            ((prefix_hashes ^ (prefix_hashes >> np.uint32(15))) + codes[offset:])
            * _GOLDEN_RATIO
        )
    counts = np.bincount(np.concatenate(hashes) >> np.uint32(32 - FEATURE_BITS))
    features = np.flatnonzero(counts > 0)
    return features, counts[features]


def _tfidf_weights(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts.astype(np.float32))) * idf[features]
    return weights / (np.sqrt(weights @ weights) or 1)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted nearest-centroid language classifier.

    ``centroids`` has one column per entry in ``labels``. ``floors`` holds each language's minimum
    accepted cosine similarity, indexed by the log2 bucket of a text's n-gram count.
    """

    idf: np.ndarray
    centroids: np.ndarray
    labels: list[str]
    floors: dict[str, np.ndarray]

    def judge(self, text: str) -> tuple[str, float, bool, int]:
        features, counts = ngram_counts(text)
        if not len(features) or not self.labels:
            return UNDETERMINED, 0.0, not len(features), 0
        similarities = _tfidf_weights(features, counts, self.idf) @ self.centroids.take(
            features, axis=0
        )
        language = self.labels[similarities.argmax()]
        score = min(float(similarities.max()), 1.0)
        length_class = int(counts.sum()).bit_length()
        is_rejected = (
            language in self.floors and score < self.floors[language][length_class]
        )
        return language, score, bool(is_rejected), length_class


def fit(
    df: DataFrame,
    config: TrainingConfig | None = None,
    *,
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Train a model on the labelled rows whose text contains at least one letter.

    If there are no such rows, the model has no labels.
    """
    config = config or TrainingConfig()
    prepare_session(df.sparkSession)
    labelled_df = df.select(column(label_col).cast("string"), text_or_empty(text_col))
    labelled_df = (
        labelled_df.toDF("label", "text").dropna().filter(col("text").rlike(r"\p{L}"))
    )
    sample_df = _sample_per_language(labelled_df, config)
    idf = _inverse_document_frequencies(labelled_df)
    model = LanguageModel(idf, *_fit_centroids(sample_df, idf, config), floors={})
    return replace(model, floors=_fit_rejection_thresholds(labelled_df, model, config))


def identify_language(
    df: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine similarity, 0 to 1) and ``rejected`` columns.

    Predictions depend only on the text, so duplicate rows get the same result. A rejected text
    still reports its nearest language, and ties go to the label that sorts first. A text that is
    null or has no letters is predicted as ``und``, scores 0 and is rejected. A model without labels
    predicts ``und`` for every text and rejects only those that are null or have no letters.
    """
    prediction = _judge(df, model)(text_or_empty(text_col))
    return df.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "rejected")}
    )


def _judge(df: DataFrame, model: LanguageModel):
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    return text_udf(
        df.sparkSession, lambda: broadcast_model.value.judge, _PREDICTION_TYPE
    )


def _inverse_document_frequencies(labelled_df: DataFrame) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Count a partition's documents per feature, with the total at index ``NUM_FEATURES``."""
        doc_counts = np.zeros(NUM_FEATURES + 1, np.int64)
        for texts in iter_text_batches(batch["text"] for batch in batches):
            doc_counts[NUM_FEATURES] += len(texts)
            for text in texts:
                doc_counts[ngram_counts(text)[0]] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_counts), "texts": doc_counts[doc_counts > 0]}
        )

    totals = (
        labelled_df.select("text")
        .mapInArrow(count_doc_frequencies, "feature bigint, texts bigint")
        .groupBy("feature")
        .agg(F.sum("texts").alias("texts"))
        .toArrow()
    )
    doc_freq = np.zeros(NUM_FEATURES + 1)
    doc_freq[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    return (
        1 + np.log((1 + doc_freq[NUM_FEATURES]) / (1 + doc_freq[:NUM_FEATURES]))
    ).astype(np.float32)


def _sample_per_language(labelled_df: DataFrame, config: TrainingConfig) -> DataFrame:
    """Take a hash-based stratified sample of distinct texts, slightly oversampling each language.

    Sampling rates come from a HyperLogLog distinct count, which avoids a full sort per language.
    """
    hashed_df = labelled_df.withColumn("draw", shiftrightunsigned(xxhash64("text"), 1))
    target_size = 1.25 * config.sample_per_language + 20
    rates = collect_bounded(
        hashed_df.groupBy("label").agg(
            target_size / hll_sketch_estimate(hll_sketch_agg("draw"))
        ),
        config.max_languages,
        "languages (see max_languages)",
    )
    rate_by_label = create_map(*(lit(value) for row in rates for value in row))
    rate = rate_by_label.cast("map<string, double>")[col("label")]
    return hashed_df.filter(col("draw") / 2.0**63 <= rate).dropDuplicates(
        ["label", "draw"]
    )


def _fit_centroids(
    sample_df: DataFrame, idf: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, list[str]]:
    def to_sparse_vector(text: str) -> tuple[np.ndarray, np.ndarray]:
        features, counts = ngram_counts(text)
        return features, _tfidf_weights(features, counts, idf)

    def cluster_language(group: pa.Table) -> pa.Table:
        sampled_vectors = group.sort_by("draw")["vector"][: config.sample_per_language]
        vectors = np.zeros((len(sampled_vectors), NUM_FEATURES), np.float32)
        for dense, sparse in zip(vectors, sampled_vectors, strict=True):
            dense[sparse["features"].values.to_numpy()] = sparse[
                "weights"
            ].values.to_numpy()
        centroids = spherical_k_means(
            vectors, config.centroids_per_language, config.iterations
        )
        return pa.table({"label": group["label"][:1], "centres": [centroids.tobytes()]})

    vector_type = "struct<features: array<bigint>, weights: array<float>>"
    vector = text_udf(sample_df.sparkSession, lambda: to_sparse_vector, vector_type)(
        "text"
    )
    centroids_df = (
        sample_df.select("label", "draw", vector.alias("vector"))
        .groupBy("label")
        .applyInArrow(cluster_language, "label string, centres binary")
    )
    rows = sorted(centroids_df.collect())
    centroids = np.frombuffer(b"".join(row.centres for row in rows), np.float32)
    labels = [
        row.label for row in rows for _ in range(len(row.centres) // (4 * NUM_FEATURES))
    ]
    return np.ascontiguousarray(centroids.reshape(-1, NUM_FEATURES).T), labels


def spherical_k_means(
    vectors: np.ndarray, num_clusters: int, iterations: int
) -> np.ndarray:
    """Fit up to ``num_clusters`` unit centroids to unit vectors, seeded with the first vectors."""
    centroids = vectors[:num_clusters]
    for _ in range(iterations):
        assignments = (vectors @ centroids.T).argmax(axis=1)
        sums = (assignments == np.unique(assignments)[:, None]).astype(
            np.float32
        ) @ vectors
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(1e-30)
    return centroids


def _fit_rejection_thresholds(
    labelled_df: DataFrame, model: LanguageModel, config: TrainingConfig
) -> dict[str, np.ndarray]:
    """Compute the minimum accepted score for each language and length class.

    Thresholds are interpolated between observed lengths and fall to zero at length zero.
    """
    mean = avg("score")
    stddev = stddev_pop("score")
    threshold = least(mean - config.deviations * stddev, config.min_share * mean)
    thresholds_df = (
        labelled_df.select("label", _judge(labelled_df, model)("text").alias("verdict"))
        .select("label", "verdict.*")
        .groupBy("lang_pred", "length_class")
        .agg(F.round(threshold, 6).alias("floor"))
        .groupBy("lang_pred")
        .agg(sort_array(collect_list(struct("length_class", "floor"))))
    )
    return {
        language: np.interp(
            np.arange(_NUM_LENGTH_CLASSES), *zip((0, 0.0), *points, strict=True)
        )
        for language, points in thresholds_df.collect()
    }
