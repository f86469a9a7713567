"""Prepare labelled numeric model inputs from the feature table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quotemill.functions.formulas import quoted, with_formulas
from quotemill.functions.numeric import finite_or_zero, log_volume
from quotemill.ml.roles import numeric_features
from quotemill.ml.split import with_split
from quotemill.operators.bars import BAR_KEY
from quotemill.operators.prices import LABEL


def with_log_volume(features: DataFrame) -> DataFrame:
    """Add ``ln_volume``, the only model feature not stored in the feature table."""
    return with_formulas(features, {"ln_volume": log_volume()})


def zero_filled_features(features: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Select the ``keep`` columns, then every numeric feature as a double with null, NaN and infinity set to 0."""
    df = with_log_volume(features)
    fill_exprs = [
        f"{finite_or_zero(name)} AS {name}"
        for name in map(quoted, numeric_features(df.columns))
    ]
    return df.selectExpr(*map(quoted, keep), *fill_exprs)


def model_input(features: DataFrame) -> DataFrame:
    """Return the ticker, date, close, ``split``, ``label`` and zero-filled numeric features for every bar."""
    labelled_df = with_split(features).withColumnRenamed(LABEL, "label")
    return zero_filled_features(labelled_df, keep=[*BAR_KEY, "close", "split", "label"])
