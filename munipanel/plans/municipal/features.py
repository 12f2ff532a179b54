"""Feature preparation for predicting a municipality's mean score.

Median imputation and feature selection use all modelling rows, so they are the same for every split.
The means and standard deviations used for scaling come from the training set only.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from munipanel.functions.hashing import TRAIN, hash_split
from munipanel.ml import FEATURES, LABEL, SPLIT
from munipanel.ml.numeric_features import (
    Standardiser,
    fit_medians,
    scaled_name,
    repartition_deterministically,
)
from munipanel.operators.columns import cast_to_double
from munipanel.operators.correlation import (
    Correlations,
    find_collinear_pairs,
    correlate,
)
from munipanel.operators.profiling import null_counts
from munipanel.plans.catalog import PANEL_KEY
from munipanel.plans.gold.panel import (
    DEPRIVATION,
    INTERNET,
    SCORE,
    has_enough_students,
    load_panel,
)
from munipanel.scratch import checkpointed
from munipanel.session import run_concurrently
from munipanel.sources.lake import Lake
from munipanel.sources.verification import VerificationError
from munipanel.summaries import create_summary_df

# The candidate predictors: connectivity, poverty, education and size.
PREDICTORS = (
    INTERNET,
    "accesos_per_capita_5_16",
    "avg_velocidad_bajada",
    "n_proveedores",
    DEPRIVATION,
    "pct_grupo_a",
    "pct_rural_survey",
    "cobertura_neta",
    "desercion",
    "aprobacion",
    "n_estudiantes",
    "poblacion_5_16",
)
COLLINEARITY_THRESHOLD = 0.85
TRAIN_PERCENT = 80


def panel_split() -> Column:
    """Assign each row to the train or test split by hashing the panel key."""
    return hash_split(PANEL_KEY, TRAIN_PERCENT)


@dataclass(frozen=True)
class Imputation:
    """Data with missing feature values and the medians to impute. A feature without a median is unusable."""

    unfilled: DataFrame
    medians: Mapping[str, float]
    nulls: Mapping[str, int]
    n_rows: int

    @property
    def rows(self) -> DataFrame:
        return self.unfilled.fillna(dict(self.medians))

    def summary(self) -> list[dict]:
        """Return the null count and median for each feature."""
        return [
            {"feature": name, "n_null": n, "median": self.medians.get(name)}
            for name, n in self.nulls.items()
        ]


def fit_imputation(df: DataFrame, features: Sequence[str]) -> Imputation:
    """Fit median imputation on a checkpointed DataFrame and verify that no nulls remain in usable features."""
    df = cast_to_double(df, features)
    medians = fit_medians(df, features)
    (n_rows, *nulls_before), (_, *nulls_after) = run_concurrently(
        df.sparkSession,
        df.agg(count("*"), *null_counts(features)).first,
        df.fillna(medians).agg(count("*"), *null_counts(list(medians))).first,
    )
    if any(nulls_after):
        raise VerificationError(
            f"nulls remain after filling: {dict(zip(medians, nulls_after))}"
        )
    return Imputation(df, medians, dict(zip(features, nulls_before)), n_rows)


def prepare_modelling_data(panel: DataFrame) -> Imputation:
    """Select panel rows with enough students, use the mean score as the label, and fit median imputation."""
    df = panel.filter(has_enough_students()).select(
        *PANEL_KEY, col(SCORE).alias(LABEL), *PREDICTORS
    )
    return fit_imputation(checkpointed(df), PREDICTORS)


def find_collinear(
    imputed: Imputation,
) -> tuple[Correlations, dict[tuple[str, str], str]]:
    """Return pairwise correlations of the predictors and label, and the predictor to drop per collinear pair."""
    correlations = correlate(imputed.rows, [*PREDICTORS, LABEL])
    return correlations, find_collinear_pairs(
        correlations, PREDICTORS, LABEL, COLLINEARITY_THRESHOLD
    )


@dataclass(frozen=True)
class ModelFrame:
    """Preprocessed modelling data. `inputs` lists the selected non-constant features in `features` vector order."""

    rows: DataFrame
    imputed: Imputation
    preparation: PipelineModel
    kept: Sequence[str]
    inputs: Sequence[str]
    n_train: int

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(f"{SPLIT} = '{TRAIN}'")

    @property
    def sizes(self) -> dict[str, int]:
        return {"n_train": self.n_train, "n_test": self.imputed.n_rows - self.n_train}

    def pipeline(self, model: Transformer) -> PipelineModel:
        """Combine the preprocessing stages and a fitted model into a pipeline that scores panel rows directly."""
        return PipelineModel([*self.preparation.stages, model])


def prepare_panel(panel: DataFrame, split: Column | None = None) -> ModelFrame:
    """Impute nulls, drop unusable and collinear predictors, split into train and test sets, and standardise."""
    split = panel_split() if split is None else split
    imputed = prepare_modelling_data(panel)
    _, dropped_by_pair = find_collinear(imputed)
    selected_features = [
        name for name in imputed.medians if name not in dropped_by_pair.values()
    ]
    standardiser = Standardiser.fit(
        imputed.rows.filter(split == TRAIN), selected_features
    )
    preprocessor = standardiser.preparation(imputed.medians)
    df = preprocessor.transform(imputed.unfilled).select(
        *PANEL_KEY,
        split.alias(SPLIT),
        LABEL,
        *map(scaled_name, selected_features),
        FEATURES,
    )
    df = repartition_deterministically(df, PANEL_KEY, imputed.n_rows)
    return ModelFrame(
        df,
        imputed,
        preprocessor,
        selected_features,
        standardiser.informative(),
        standardiser.n_rows,
    )


def load_model_frame(spark: SparkSession, data_dir: str) -> ModelFrame:
    """Build the panel from `data_dir` and preprocess it for modelling."""
    return prepare_panel(load_panel(spark, data_dir))


def impute_panel(lake: Lake, panel: DataFrame) -> DataFrame:
    """Impute the modelling data, count imputed values per row, and report each feature's null count and median."""
    imputed = prepare_modelling_data(panel)
    lake.report("panel_medians", imputed.summary())
    n_filled_sql = " + ".join(
        ["0", *(f"int({name} IS NULL)" for name in imputed.medians)]
    )
    return imputed.unfilled.withColumn("n_filled", expr(n_filled_sql)).fillna(
        dict(imputed.medians)
    )


def panel_imputed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputed modelling data for `data_dir`, with the number of imputed values per row."""
    return impute_panel(Lake.scratch(spark), load_panel(spark, data_dir))


def feature_collinearity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tabulate pairwise correlations of the predictors and label, with the predictor dropped per collinear pair."""
    correlations, dropped_by_pair = find_collinear(
        prepare_modelling_data(load_panel(spark, data_dir))
    )
    pairs = (
        {
            "var_a": a,
            "var_b": b,
            "r": correlations[a, b].r,
            "dropped": dropped_by_pair.get((a, b)),
        }
        for a, b in combinations([*PREDICTORS, LABEL], 2)
    )
    return create_summary_df(
        spark, pairs, "var_a string, var_b string, r double, dropped string"
    )


def panel_model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the split, label and standardised predictors for the score models. Dropped predictors are null."""
    frame = load_model_frame(spark, data_dir)
    predictors = (
        f"{scaled_name(name) if name in frame.kept else 'double(NULL)'} AS {name}"
        for name in PREDICTORS
    )
    return frame.rows.selectExpr(*PANEL_KEY, SPLIT, LABEL, *predictors)
