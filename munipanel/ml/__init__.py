"""Feature preparation, model fitting and evaluation on Spark ML."""

SEED = 42
FEATURES = "features"
LABEL = "label"
SPLIT = "split"
