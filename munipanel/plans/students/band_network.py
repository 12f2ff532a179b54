"""A neural network that predicts a student's score band from school and household features."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, get, lit, map_from_arrays

from munipanel.functions.aggregates import sum_if
from munipanel.functions.hashing import TEST, TRAIN
from munipanel.ml import FEATURES, SPLIT
from munipanel.ml.categories import IndexedPipeline, SlotEncoder
from munipanel.ml.classification import class_probability
from munipanel.ml.metrics import classification_report
from munipanel.ml.network import (
    CLASS_COUNTS,
    fit_network,
    parameter_count,
    build_stacked_examples,
)
from munipanel.ml.selection import find_trial, mark_best
from munipanel.operators.comparisons import OVERALL
from munipanel.operators.filters import filter_rejected
from munipanel.plans.silver.exams import (
    clean_exams,
    exam_rules,
    load_exams,
    parse_exams,
)
from munipanel.plans.students.features import (
    BAND_COLUMN,
    CATEGORICAL_COLUMNS,
    LABELS,
    PROFILE_KEY,
    STUDENT_ID_COLUMN,
    count_profiles,
    fit_encoder,
    in_tuning_sample,
    score_profiles,
    assign_student_split,
    with_profile_scores,
)
from munipanel.scratch import checkpointed
from munipanel.session import map_concurrently, run_concurrently
from munipanel.sources.lake import Lake
from munipanel.sources.raw import read_raw
from munipanel.summaries import create_summary_df

HIDDEN_LAYERS = ((32,), (64,), (64, 32))
SWEEP_ITERATIONS = 40
FINAL_ITERATIONS = 80
NETWORK_MODEL = "student_bands"


def predicted_band() -> Column:
    """Map the predicted class index to its band name."""
    return get(lit(LABELS), col("prediction").cast("int"))


def band_report(predicted_profiles: DataFrame) -> DataFrame:
    """Return each split's confusion matrix and class metrics for the `predicted` band, weighted by student count."""
    band_counts = explode(map_from_arrays(lit(LABELS), CLASS_COUNTS)).alias(
        BAND_COLUMN, "students"
    )
    predictions = predicted_profiles.select(SPLIT, "predicted", band_counts)
    placeholder_df = create_summary_df(
        predictions.sparkSession, [{SPLIT: TRAIN}, {SPLIT: TEST}], f"{SPLIT} string"
    )
    all_splits_df = predictions.unionByName(placeholder_df, allowMissingColumns=True)
    return classification_report(
        all_splits_df, BAND_COLUMN, "predicted", LABELS, by=[SPLIT], weight="students"
    )


def _largest_layers(n_inputs: int) -> list[int]:
    return [n_inputs, *max(HIDDEN_LAYERS, key=sum), len(LABELS)]


def sweep_architectures(sample: DataFrame) -> list[dict]:
    """Fit each architecture on the tuning sample's profiles, and mark the trial with the best test F1."""
    encoder = fit_encoder(sample)
    n_train, n_test = sample.agg(
        *(sum_if(col(SPLIT) == split, "n") for split in (TRAIN, TEST))
    ).first()
    examples = checkpointed(
        encoder.preparation()
        .transform(sample)
        .select(*PROFILE_KEY, FEATURES, CLASS_COUNTS)
    )
    largest_layers = _largest_layers(encoder.n_slots)
    train_df, block_size = build_stacked_examples(
        examples.filter(col(SPLIT) == TRAIN), PROFILE_KEY, n_train, largest_layers
    )

    def run_trial(hidden_layers: tuple[int, ...]) -> dict:
        layers = [encoder.n_slots, *hidden_layers, len(LABELS)]
        network = fit_network(train_df, layers, SWEEP_ITERATIONS, block_size)
        test_predictions = network.transform(
            examples.filter(col(SPLIT) == TEST)
        ).withColumn("predicted", predicted_band())
        overall_metrics = (
            band_report(test_predictions)
            .filter((col("class") == OVERALL) & (col("n") > 0))
            .first()
        )
        return {
            "hidden": hidden_layers,
            "hidden_layers": "-".join(map(str, hidden_layers)),
            "n_inputs": encoder.n_slots,
            "n_params": parameter_count(layers),
            "n_train": n_train,
            "n_test": n_test,
            "accuracy": overall_metrics and overall_metrics.recall,
            "f1": overall_metrics and overall_metrics.f1,
        }

    return mark_best(
        map_concurrently(sample.sparkSession, run_trial, HIDDEN_LAYERS),
        "f1",
        "chosen",
        decimals=4,
    )


def train_band_network(lake: Lake, profiles: DataFrame) -> IndexedPipeline:
    """Select an architecture on the tuning sample, refit on the full training set, and save the pipeline."""

    def prepare_refit() -> tuple[SlotEncoder, IndexedPipeline, tuple[DataFrame, int]]:
        encoder = fit_encoder(profiles)
        preprocessor = encoder.preparation()
        largest_layers = _largest_layers(encoder.n_slots)
        train_profiles = profiles.filter(col(SPLIT) == TRAIN)
        n_train = train_profiles.agg(F.sum("n")).first()[0] or 0
        return (
            encoder,
            preprocessor,
            build_stacked_examples(
                preprocessor.transform(train_profiles),
                PROFILE_KEY,
                n_train,
                largest_layers,
            ),
        )

    trials, (encoder, preprocessor, (train_df, block_size)) = run_concurrently(
        lake.spark,
        lambda: sweep_architectures(profiles.filter("in_sample")),
        prepare_refit,
    )
    band_counts = (
        F.sum(col(CLASS_COUNTS)[label]).alias(band) for label, band in enumerate(LABELS)
    )
    lake.report("student_band_counts", profiles.agg(*band_counts))
    lake.report(
        "student_category_nulls",
        [{name: encoder.index.totals[name].n_null for name in CATEGORICAL_COLUMNS}],
    )
    lake.report("student_network_sweep", trials)

    layers = [encoder.n_slots, *find_trial(trials, chosen=True)["hidden"], len(LABELS)]
    pipeline = preprocessor.then(
        fit_network(train_df, layers, FINAL_ITERATIONS, block_size)
    )
    pipeline.save(lake, NETWORK_MODEL)
    return pipeline


def evaluate_band_network(lake: Lake, exams: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Train and save the network, write its train/test report, and return per-profile predictions and the report."""
    profiles = count_profiles(exams)
    scores = score_profiles(
        train_band_network(lake, profiles), profiles, {"predicted": predicted_band()}
    )
    report = band_report(with_profile_scores(profiles, scores))
    lake.report("student_band_report", report)
    return scores, report


def predict_bands(lake: Lake, exams: DataFrame) -> DataFrame:
    """Train, save and evaluate the network, and return the predicted band for every exam."""
    scores, _ = evaluate_band_network(lake, exams)
    return with_profile_scores(exams, scores).select(
        STUDENT_ID_COLUMN, assign_student_split(), BAND_COLUMN, "predicted"
    )


def predict_pending(lake: Lake, raw_exams: DataFrame) -> DataFrame:
    """Use the saved network to predict the band and class probabilities for students without a valid score."""
    pending_df = filter_rejected(parse_exams(raw_exams), exam_rules())
    outputs = {"predicted": predicted_band()}
    outputs |= {
        f"p_{band.lower()}": class_probability(label)
        for label, band in enumerate(LABELS)
    }
    scores = score_profiles(
        IndexedPipeline.load(lake, NETWORK_MODEL), pending_df, outputs
    )
    return with_profile_scores(pending_df, scores).select(STUDENT_ID_COLUMN, *outputs)


def network_architecture_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three network architectures on the tuning sample."""
    trials = sweep_architectures(
        count_profiles(load_exams(spark, data_dir).filter(in_tuning_sample()))
    )
    schema = (
        "hidden_layers string, n_inputs int, n_params bigint, n_train bigint, n_test bigint, "
        "accuracy double, f1 double, chosen boolean"
    )
    return create_summary_df(spark, trials, schema)


def student_band_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted band for every exam."""
    return predict_bands(Lake.scratch(spark), load_exams(spark, data_dir))


def student_band_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network's confusion matrix for both splits, with precision, recall and F1 per band and overall."""
    _, report = evaluate_band_network(Lake.scratch(spark), load_exams(spark, data_dir))
    return report.withColumnRenamed("class", "band")


def score_pending_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the network, then reload it to score registered students who have no result yet."""
    lake = Lake.scratch(spark)
    raw_exams = read_raw(spark, data_dir, "exam_results")
    train_band_network(lake, count_profiles(clean_exams(raw_exams)))
    return predict_pending(lake, raw_exams)
