"""Model selection for hyperparameter sweeps. A trial is a dict of parameters, the fitted `model` and its metrics."""

import math
from collections.abc import Mapping, Sequence
from itertools import product


def build_param_grid(**param_values: Sequence) -> list[dict]:
    """Return every combination of parameter values, with the last parameter varying fastest."""
    return [
        dict(zip(param_values, values)) for values in product(*param_values.values())
    ]


def mark_best(
    trials: Sequence[Mapping], metric: str, flag: str, decimals: int | None = None
) -> list[dict]:
    """Set `flag` on the trial with the highest metric. Missing metrics rank last, and ties go to the earlier trial."""

    def get_score(trial: Mapping) -> float:
        if trial.get(metric) is None:
            return -math.inf
        return trial[metric] if decimals is None else round(trial[metric], decimals)

    best = max(trials, key=get_score, default=None)
    return [{**trial, flag: trial is best} for trial in trials]


def find_trial(trials: Sequence[Mapping], **criteria) -> Mapping | None:
    """Return the first trial that matches all criteria, or None."""
    return next(
        (
            trial
            for trial in trials
            if all(trial[key] == value for key, value in criteria.items())
        ),
        None,
    )


def strip_models(trials: Sequence[Mapping]) -> list[dict]:
    """Return the trials without their `model`, leaving parameters and metrics for reporting."""
    return [
        {key: value for key, value in trial.items() if key != "model"}
        for trial in trials
    ]
