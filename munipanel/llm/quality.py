"""Score document quality with an ordinal regression model on hashed text features, and filter by tail probability.

The model is trained on a bounded sample of rated documents. Spark extracts their features and selects those
associated with the grade, so training only needs one small sparse matrix. Scoring scans the corpus once, without a
shuffle.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    log,
    when,
    xxhash64,
)

from munipanel.llm.arrays import (
    combine_hashes,
    expand_group_indices,
    build_list_array,
    build_struct_array,
    count_unique_values,
)
from munipanel.llm.ordinal import fit_cumulative_link, prior_scales, tail_probabilities
from munipanel.llm.tables import read_table, sanitize_text
from munipanel.llm.tasks import make_text_udf
from munipanel.llm.words import Words, split_terms, split_words
from munipanel.scratch import stage_to_parquet

TOXIC, JUNK, CLEAN = 0, 1, 2
MAX_EXAMPLES = 20_000
MAX_FEATURES = 2048
FIT_STEPS = 150
STEM_BYTES = 5

_TERM, _STEM, _SHAPE, _FIGURE = range(4)
_PREDICTION_TYPE = "struct<expected_grade double, tail_probability double>"


def _build_byte_classes() -> np.ndarray:
    """Map lowercase and non-ASCII bytes to `a`, uppercase to `A` and digits to `0`. Punctuation maps to itself."""
    classes = np.arange(256, dtype=np.int64)
    for first, last in ("az", "AZ", "09"):
        classes[ord(first) : ord(last) + 1] = ord(first)
    classes[0x80:] = ord("a")
    return classes


_BYTE_CLASS = _build_byte_classes()


@dataclass(frozen=True)
class QualityModel:
    """An ordinal model: ascending `grades`, thresholds between adjacent grades, and weights for the hashed `features`."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def grade(self, texts: pa.Array, min_grade: int) -> pa.Array:
        """Return each text's expected grade and P(grade >= `min_grade`). Blank texts get the lowest grade."""
        if not len(self.grades):
            return build_struct_array(
                expected_grade=pa.nulls(len(texts), pa.float64()),
                tail_probability=np.ones(len(texts)),
            )
        text_idx, feature_idx = _filter_known_features(
            *extract_text_features(texts), self.features
        )
        tail_probs = tail_probabilities(
            np.bincount(text_idx, self.weights[feature_idx], len(texts)),
            self.thresholds,
        )
        tail_probs[
            pc.equal(pc.ascii_trim_whitespace(texts), "").to_numpy(zero_copy_only=False)
        ] = 0
        padded_tail_probs = np.column_stack(
            [np.ones(len(texts)), tail_probs, np.zeros(len(texts))]
        )
        return build_struct_array(
            expected_grade=self.grades[0]
            + (tail_probs * np.diff(self.grades)).sum(axis=1),
            tail_probability=padded_tail_probs[
                :, np.searchsorted(self.grades, min_grade)
            ].copy(),
        )


def extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and 32-bit feature hash of each distinct (text, feature) pair.

    Features are terms and their stems (so a single word can still matter in a long text), word shape frequencies,
    and repetition ratios.
    """
    terms = split_terms(texts)
    words = split_words(texts)
    term_text_idx = terms.owners
    has_stem = terms.ends - terms.starts > STEM_BYTES
    features_by_kind = {
        _TERM: (term_text_idx, terms.hashes()),
        _STEM: (term_text_idx[has_stem], terms.hashes(STEM_BYTES)[has_stem]),
        _SHAPE: _compute_shape_features(words),
        _FIGURE: _compute_repetition_features(words),
    }
    keys = [
        text_idx << 32 | (combine_hashes(values, kind) >> 32).view(np.int64)
        for kind, (text_idx, values) in features_by_kind.items()
    ]
    unique_keys, _ = count_unique_values(np.concatenate(keys))
    return unique_keys >> 32, unique_keys.astype(np.int32)


def labels_to_ratings(labels: DataFrame) -> DataFrame:
    """Map two 0/1 flags to a grade: `TOXIC` if toxic, else `CLEAN` or `JUNK` by quality; null if a required flag is null."""
    grade_expr = f"CASE toxic WHEN 1 THEN {TOXIC} WHEN 0 THEN CASE quality WHEN 1 THEN {CLEAN} WHEN 0 THEN {JUNK} END END"
    return labels.selectExpr("doc_id", f"{grade_expr} AS grade")


def fit_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
) -> QualityModel:
    """Fit a model on the full texts of up to `max_examples` ratings (`doc_id`, integer `grade`), sampled by hash.

    Ratings with a null field or no matching document are dropped. Duplicate ratings count once, and conflicting
    ratings are all kept. If several texts share a rated id, only one is used. A model trained on a single grade
    always predicts that grade. A model with no training data predicts a null grade and keeps every document.
    """
    spark = documents.sparkSession
    valid_ratings = (
        ratings.select("doc_id", col("grade").cast("int")).dropna().distinct()
    )
    sample = broadcast(
        valid_ratings.orderBy(xxhash64("doc_id"), "doc_id", "grade").limit(max_examples)
    )
    features_udf = make_text_udf(spark, _extract_feature_lists, "array<int>")
    rated_docs = documents.select("doc_id", sanitize_text().alias("text")).join(
        sample, "doc_id"
    )
    grouped = rated_docs.withColumn("features", features_udf("text")).groupBy(
        "doc_id", "grade"
    )
    examples = stage_to_parquet(grouped.agg(F.min("features").alias("features")))

    grade_counts = dict(sorted(examples.groupBy("grade").count().collect()))
    grades = np.array(list(grade_counts), np.int64)
    if len(grades) < 2:
        return QualityModel(grades, np.empty(0), np.empty(0, np.int32), np.empty(0))
    features = _select_features(examples, grade_counts, max_features)
    matrix = examples.withColumn(
        "features", _lookup_feature_indices(features)
    ).toArrow()
    matrix = matrix.sort_by([("doc_id", "ascending"), ("grade", "ascending")])
    rows, _ = expand_group_indices(pc.list_value_length(matrix["features"]).to_numpy())
    columns = pc.list_flatten(matrix["features"]).to_numpy().astype(np.int64)
    levels = np.searchsorted(grades, matrix["grade"].to_numpy())
    scales = prior_scales(rows, columns, levels, len(features))
    weights, thresholds = fit_cumulative_link(rows, columns, levels, scales, FIT_STEPS)
    return QualityModel(grades, thresholds, features, weights)


def grade_documents(
    documents: DataFrame, model: QualityModel, min_grade: int, confidence: float = 0.5
) -> DataFrame:
    """Return the `expected_grade`, P(grade >= `min_grade`) and a `keep` flag for each input row.

    Scores depend only on the full text, so null and duplicate ids pass through and other columns are ignored. A
    null or blank text gets the lowest grade with probability 1. The `confidence` threshold is inclusive.
    """
    predictions = documents.select(
        "doc_id", _build_prediction_column(documents, model, min_grade).alias("graded")
    )
    return predictions.select("doc_id", "graded.*").withColumn(
        "keep", col("tail_probability") >= confidence
    )


def filter_by_quality(
    documents: DataFrame, model: QualityModel, min_grade: int, confidence: float = 0.5
) -> DataFrame:
    """Return the rows that `grade_documents` would keep, with all their columns."""
    return documents.filter(
        _build_prediction_column(documents, model, min_grade)["tail_probability"]
        >= confidence
    )


def fit_on_labels(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit a quality model on the labelled documents in `data_dir`."""
    ratings = labels_to_ratings(read_table(spark, data_dir, "labels"))
    return fit_quality_model(read_table(spark, data_dir, "documents"), ratings)


def predict_quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade and whether it is more likely to be clean than junk or toxic."""
    return grade_documents(
        read_table(spark, data_dir, "documents"), fit_on_labels(spark, data_dir), CLEAN
    )


def _build_prediction_column(
    documents: DataFrame, model: QualityModel, min_grade: int
) -> Column:
    return make_text_udf(
        documents.sparkSession,
        partial(model.grade, min_grade=min_grade),
        _PREDICTION_TYPE,
    )(sanitize_text())


def _select_features(
    examples: DataFrame, grade_counts: dict[int, int], max_features: int
) -> np.ndarray:
    """Select the top features by G-test against the grade, among those that pass the Bayesian information criterion."""
    n_examples = sum(grade_counts.values())
    feature_count, terms = count("*"), []
    for grade, grade_count in grade_counts.items():
        joint_count = count_if(col("grade") == grade)
        for observed, total in (
            (joint_count, feature_count),
            (grade_count - joint_count, n_examples - feature_count),
        ):
            terms.append(
                when(
                    observed > 0,
                    observed * log(observed * n_examples / (total * grade_count)),
                ).otherwise(0)
            )
    feature_stats = examples.select(
        "grade", explode("features").alias("feature")
    ).groupBy("feature")
    feature_stats = feature_stats.agg((2 * sum(terms)).alias("evidence"))
    significant = feature_stats.filter(
        col("evidence") > (len(grade_counts) - 1) * math.log(n_examples)
    )
    top_features = significant.orderBy(desc("evidence"), "feature").limit(max_features)
    return np.array([row.feature for row in top_features.collect()], np.int32)


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    text_idx, feature_hashes = extract_text_features(texts)
    return build_list_array(text_idx, len(texts), feature_hashes)


def _lookup_feature_indices(vocabulary: np.ndarray) -> Column:
    """Map each example's feature hashes to their indices in `vocabulary`, dropping unknown features."""

    @arrow_udf("array<int>")
    def index_features(feature_lists: pa.Array) -> pa.Array:
        row_idx, _ = expand_group_indices(feature_lists.value_lengths().to_numpy())
        row_idx, feature_idx = _filter_known_features(
            row_idx, feature_lists.flatten().to_numpy(), vocabulary
        )
        return build_list_array(row_idx, len(feature_lists), feature_idx)

    return index_features("features")


def _filter_known_features(
    text_idx: np.ndarray, feature_hashes: np.ndarray, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    feature_idx = (
        pc.index_in(pa.array(feature_hashes), pa.array(vocabulary))
        .fill_null(-1)
        .to_numpy()
    )
    known = np.flatnonzero(feature_idx >= 0)
    return text_idx[known], feature_idx[known]


def _compute_shape_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Encode each text's word shape frequencies. A word's shape is the classes of its first and last byte."""
    shapes = (
        _BYTE_CLASS[words.data[words.starts]] << 8
        | _BYTE_CLASS[words.data[words.ends - 1]]
    )
    keys, counts = count_unique_values(words.owners << 16 | shapes)
    return _thermometer_encode(
        keys >> 16, keys & 0xFFFF, counts / words.counts[keys >> 16]
    )


def _compute_repetition_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Encode the fractions of words that repeat the word at lag 1, the word at lag 2, and any earlier word."""
    n_texts = len(words.counts)
    keys = words.owners << 40 | (words.hashes() >> 24).view(np.int64)
    repeat_counts = [
        np.bincount(keys[lag:][keys[lag:] == keys[:-lag]] >> 40, minlength=n_texts)
        for lag in (1, 2)
    ]
    repeat_counts.append(
        words.counts
        - np.bincount(count_unique_values(keys)[0] >> 40, minlength=n_texts)
    )
    metric_ids, text_idx = expand_group_indices(np.full(len(repeat_counts), n_texts))
    return _thermometer_encode(
        text_idx,
        metric_ids,
        (np.stack(repeat_counts) / np.maximum(words.counts, 1)).ravel(),
    )


def _thermometer_encode(
    text_idx: np.ndarray, feature_ids: np.ndarray, ratios: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Emit one feature per 0.1 step that a ratio reaches, so a linear model can fit nonlinear effects."""
    ratio_idx, bucket = expand_group_indices((10 * ratios).astype(np.int64))
    return text_idx[ratio_idx], (feature_ids[ratio_idx] << 4 | bucket).astype(np.uint64)
