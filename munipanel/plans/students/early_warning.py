"""Early warning classifier that flags students at risk of a low score before the exam."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode

from munipanel.functions.hashing import TRAIN
from munipanel.ml import FEATURES, LABEL, SPLIT
from munipanel.ml.categories import IndexedPipeline
from munipanel.ml.classification import class_probability, fit_logistic
from munipanel.ml.network import CLASS_COUNTS
from munipanel.plans.silver.exams import LOW, load_exams
from munipanel.plans.students.features import (
    BAND_COLUMN,
    LABELS,
    STUDENT_ID_COLUMN,
    count_profiles,
    fit_encoder,
    score_profiles,
    assign_student_split,
    with_profile_scores,
)
from munipanel.scratch import checkpointed

DEFAULT_THRESHOLD = 0.5
MAX_ITERATIONS = 30
# Light regularisation keeps the coefficients of rare categories finite.
REG_PARAM = 0.001


def fit_risk_model(profiles: DataFrame) -> IndexedPipeline | None:
    """Fit a logistic regression for the low band with balanced class weights. Return None without training data.

    The low band is a rare class, so an unweighted model would almost never predict it.
    """
    train_profiles = profiles.filter(col(SPLIT) == TRAIN)
    low_count = col(CLASS_COUNTS)[LABELS.index(LOW)]
    class_counts = [col("n") - low_count, low_count]
    n_students, *class_totals = train_profiles.agg(
        F.sum("n"), *map(F.sum, class_counts)
    ).first()
    if not n_students:
        return None
    weights = [
        count * (n_students / 2 / max(total, 1))
        for count, total in zip(class_counts, class_totals)
    ]
    preprocessor = fit_encoder(profiles).preparation()
    examples = preprocessor.transform(train_profiles).select(
        FEATURES, posexplode(array(*weights)).alias(LABEL, "weight")
    )
    model = fit_logistic(
        checkpointed(examples.filter("weight > 0")),
        MAX_ITERATIONS,
        REG_PARAM,
        weight="weight",
    )
    return preprocessor.then(model)


def flag_students(exams: DataFrame) -> DataFrame:
    """Return each exam's low-band probability, and flag those above `DEFAULT_THRESHOLD`."""
    profiles = count_profiles(exams)
    model = fit_risk_model(profiles)
    if model is None:
        scored_df = exams.withColumn("risk", lit(DEFAULT_THRESHOLD))
    else:
        scored_df = with_profile_scores(
            exams, score_profiles(model, profiles, {"risk": class_probability(1)})
        )
    is_low = col(BAND_COLUMN) == LOW
    is_flagged = col("risk") > DEFAULT_THRESHOLD
    return scored_df.select(
        STUDENT_ID_COLUMN,
        assign_student_split(),
        is_low.alias("is_low"),
        "risk",
        is_flagged.alias("flagged"),
    )


def early_warning_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the students in `data_dir` and flag those at risk as candidates for early support."""
    return flag_students(load_exams(spark, data_dir))
