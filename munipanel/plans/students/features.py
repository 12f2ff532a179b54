"""Student features available before the exam.

All features are categorical, so there are far fewer profiles (distinct feature combinations) than students.
Each profile is encoded and scored once, which is equivalent to processing every row.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, col, count, count_if, lit

from munipanel.functions.expressions import alias_columns
from munipanel.functions.hashing import fingerprint, hash_split, in_sample
from munipanel.ml import LABEL, SEED, SPLIT
from munipanel.ml.categories import IndexedPipeline, SlotEncoder
from munipanel.ml.network import CLASS_COUNTS
from munipanel.ml.numeric_features import repartition_deterministically
from munipanel.operators.joins import lookup_join
from munipanel.plans.silver.exams import BANDS, HOME_FLAGS, load_exams
from munipanel.scratch import checkpointed

STUDENT_ID_COLUMN = "estu_consecutivo"
BAND_COLUMN = "rango_punt_global"
# A band's class label is its index in this list.
LABELS = sorted(BANDS)
# Categorical school and household features, in feature vector order.
CATEGORICAL_COLUMNS = (
    "cole_area_ubicacion",
    "cole_naturaleza",
    "cole_bilingue",
    "cole_calendario",
    "cole_jornada",
    "cole_caracter",
    "cole_genero",
    "estu_genero",
    "fami_estratovivienda",
    "cod_depto",
)
FEATURE_COLUMNS = (*CATEGORICAL_COLUMNS, *HOME_FLAGS)
PROFILE_KEY = (*FEATURE_COLUMNS, SPLIT, "in_sample")
TRAIN_PERCENT = 80
SAMPLE_PERCENT = 10


def assign_student_split() -> Column:
    """Assign the train/test split by hashing the student ID, so all of a student's rows share a split."""
    return hash_split([STUDENT_ID_COLUMN], TRAIN_PERCENT).alias(SPLIT)


def in_tuning_sample() -> Column:
    """Return a predicate for the 10% sample of students used for hyperparameter tuning."""
    return in_sample([STUDENT_ID_COLUMN], SAMPLE_PERCENT, SEED)


def count_profiles(exams: DataFrame) -> DataFrame:
    """Count exams in total (`n`) and by label (`class_counts`) per profile, split and tuning sample flag."""
    class_counts = array(*(count_if(col(BAND_COLUMN) == band) for band in LABELS))
    grouped_exams = exams.groupBy(
        *FEATURE_COLUMNS, assign_student_split(), in_tuning_sample().alias("in_sample")
    )
    counts_df = checkpointed(
        grouped_exams.agg(count("*").alias("n"), class_counts.alias(CLASS_COUNTS))
    )
    return repartition_deterministically(counts_df, PROFILE_KEY, counts_df.count())


def fit_encoder(profiles: DataFrame) -> SlotEncoder:
    """Fit the feature encoding and scaling on profiles, weighted by exam count."""
    return SlotEncoder.fit(profiles, CATEGORICAL_COLUMNS, HOME_FLAGS, weight="n")


def score_profiles(
    model: IndexedPipeline, df: DataFrame, outputs: Mapping[str, Column]
) -> DataFrame:
    """Score each distinct profile in `df`, and return the `outputs` columns keyed by profile fingerprint."""
    scored_df = model.transform(df.select(*FEATURE_COLUMNS).distinct())
    return checkpointed(
        scored_df.select(
            fingerprint(FEATURE_COLUMNS).alias("profile"), *alias_columns(outputs)
        )
    )


def with_profile_scores(df: DataFrame, scores: DataFrame) -> DataFrame:
    """Join `scores` to `df` using the profile fingerprint as the join key."""
    return lookup_join(
        df.withColumn("profile", fingerprint(FEATURE_COLUMNS)), scores, ["profile"]
    ).drop("profile")


def exam_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exams in the tuning sample, which is deterministic across runs."""
    return (
        load_exams(spark, data_dir)
        .filter(in_tuning_sample())
        .select(STUDENT_ID_COLUMN, "ano", "cod_mpio", "punt_global", BAND_COLUMN)
    )


def student_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and scaled sparse feature vector for every exam."""
    exams = load_exams(spark, data_dir).select(
        STUDENT_ID_COLUMN, BAND_COLUMN, *FEATURE_COLUMNS
    )
    encoder = SlotEncoder.fit(exams, CATEGORICAL_COLUMNS, HOME_FLAGS)
    label = (array_position(lit(LABELS), col(BAND_COLUMN)) - 1).cast("int").alias(LABEL)
    return encoder.encode(exams).select(
        STUDENT_ID_COLUMN,
        label,
        lit(encoder.n_slots).alias("n_slots"),
        "slots",
        "slot_values",
    )
