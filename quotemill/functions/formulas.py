"""Helpers for applying named SQL formulas to a DataFrame."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Formulas = Mapping[str, str]


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Escape and quote a Python string as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def with_formulas(df: DataFrame, formulas: Formulas) -> DataFrame:
    """Add or replace one column per formula, all in a single projection."""
    if not formulas:
        return df
    if formulas.keys().isdisjoint(df.columns):
        return df.selectExpr(
            "*", *(f"{formula} AS {quoted(name)}" for name, formula in formulas.items())
        )
    return df.withColumns({name: F.expr(formula) for name, formula in formulas.items()})
