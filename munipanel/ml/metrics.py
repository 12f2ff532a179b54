"""Model evaluation as aggregations: all metrics for any number of models and splits are computed in one pass."""

from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    map_from_arrays,
    sqrt,
    try_divide,
)

from munipanel.functions.aggregates import steady_variance
from munipanel.functions.expressions import quoted
from munipanel.operators.comparisons import OVERALL
from munipanel.operators.filters import filter_not_null
from munipanel.operators.ranking import with_running_totals


def compute_regression_metrics(
    predictions: DataFrame, label_col: str, prediction_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n`, `mae`, `mse`, `rmse` and `r2` per group. `r2` is null when the label is constant."""
    error = f"double({quoted(label_col)} - {quoted(prediction_col)})"
    mse = expr(f"avg({error} * {error})")
    return predictions.groupBy(*by).agg(
        count("*").alias("n"),
        expr(f"avg(abs({error})) AS mae"),
        mse.alias("mse"),
        sqrt(mse).alias("rmse"),
        (1 - try_divide(mse, steady_variance(label_col, sample=False))).alias("r2"),
    )


def classification_report(
    predictions: DataFrame,
    label_col: str,
    prediction_col: str,
    classes: Sequence,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute the confusion matrix row, precision, recall and F1 for each group and true `class`.

    The `ALL` class holds total counts and support-weighted metrics, so its recall equals the accuracy.
    A metric with a zero denominator is 0. `weight` optionally names a column of frequency weights.
    """
    actual, predicted = (
        array_position(lit(list(classes)), col(name)) - 1
        for name in (label_col, prediction_col)
    )
    weight_sql = quoted(weight) if weight else "1"
    cells = (
        expr(
            f"coalesce(sum(if(_actual = {i} AND _guess = {j}, {weight_sql}, 0)), 0) AS {_confusion_cell_name(i, j)}"
        )
        for i, j in product(range(len(classes)), repeat=2)
    )
    confusion_df = (
        predictions.withColumns({"_actual": actual, "_guess": predicted})
        .groupBy(*by)
        .agg(*cells)
    )
    class_exprs = _build_report_exprs(classes)
    structs = (
        ", ".join(f"{sql} AS {quoted(key)}" for key, sql in exprs.items())
        for exprs in class_exprs.values()
    )
    report = map_from_arrays(
        lit(list(class_exprs)),
        array(*(expr(f"struct({fields})") for fields in structs)),
    )
    return confusion_df.select(*by, explode(report).alias("class", "line")).select(
        *by, "class", "line.*"
    )


def _confusion_cell_name(actual: int, predicted: int) -> str:
    return f"cell_{actual}_{predicted}"


def _build_report_exprs(classes: Sequence) -> dict[str, dict[str, str]]:
    """Build SQL expressions over the confusion matrix cells for the per-class and overall counts and metrics."""

    def sum_sql(terms: Iterable[str]) -> str:
        return f"({' + '.join(terms)})"

    def ratio_sql(numerator: str, denominator: str) -> str:
        return f"coalesce(try_divide({numerator}, {denominator}), 0D)"

    class_exprs = {}
    for i, name in enumerate(classes):
        row = {
            f"pred_{predicted}".lower(): _confusion_cell_name(i, j)
            for j, predicted in enumerate(classes)
        }
        support = sum_sql(row.values())
        true_positives = _confusion_cell_name(i, i)
        n_predicted = sum_sql(_confusion_cell_name(j, i) for j in range(len(classes)))
        metrics = {
            "precision": ratio_sql(true_positives, n_predicted),
            "recall": ratio_sql(true_positives, support),
            "f1": ratio_sql(f"2 * {true_positives}", f"{support} + {n_predicted}"),
        }
        class_exprs[str(name)] = {"n": support, **row, **metrics}
    overall = {
        key: sum_sql(exprs[key] for exprs in class_exprs.values())
        for key in ("n", *row)
    }
    for key in metrics:
        overall[key] = ratio_sql(
            sum_sql(f"{exprs['n']} * {exprs[key]}" for exprs in class_exprs.values()),
            overall["n"],
        )
    return class_exprs | {OVERALL: overall}


def compute_auc_metrics(
    scored_df: DataFrame, is_positive_col: str, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ROC AUC and precision-recall AUC per group. Both are null if either class is empty.

    Every distinct score is used as a threshold, so there is no binning and ties get half credit.
    The precision-recall curve starts at the precision of the highest threshold.
    """
    is_positive = quoted(is_positive_col)
    thresholds_df = (
        filter_not_null(scored_df, [score_col, is_positive_col])
        .groupBy(*by, score_col)
        .agg(
            expr(f"count_if({is_positive}) AS pos"),
            expr(f"count_if(NOT {is_positive}) AS neg"),
        )
    )
    curve_df = with_running_totals(
        thresholds_df, [desc(score_col)], {"tp": "pos", "fp": "neg"}, by
    )
    precision = "tp / (tp + fp)"
    prev_precision = f"coalesce(try_divide(tp - pos, tp - pos + fp - neg), {precision})"
    has_both_classes = "sum(pos) > 0 AND sum(neg) > 0"
    return curve_df.groupBy(*by).agg(
        expr("coalesce(sum(pos), 0) AS n_pos"),
        expr("coalesce(sum(neg), 0) AS n_neg"),
        expr(
            f"if({has_both_classes}, sum(neg * (tp - pos / 2)) / sum(pos) / sum(neg), NULL) AS auc_roc"
        ),
        expr(
            f"if({has_both_classes}, sum(pos * ({precision} + {prev_precision}) / 2) / sum(pos), NULL) AS auc_pr"
        ),
    )
