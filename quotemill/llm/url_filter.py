"""URL filtering using explicit allow/block rules, falling back to logistic regression on hashed character n-grams.

Parsing, hashing and scoring all run in the JVM without a shuffle.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.frames import sanitize_text, unique_column_name

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An ``allow`` or ``block`` rule for a host and all its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A verdict is 'allow' or 'block', not {self.verdict!r}")


def extract_host(url: Column) -> Column:
    """Extract the host (after the first ``://``, up to any ``/``, ``?`` or ``#``), lowercasing A-Z. Empty if absent."""
    return F.translate(
        F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def extract_path(url: Column) -> Column:
    """Extract the path (after the host, up to any ``?`` or ``#``). Empty if the URL has no ``://``."""
    return F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2)


@dataclass(frozen=True)
class UrlModel:
    """A fitted logistic regression model, or a constant score if the training data was missing a class."""

    regression: LogisticRegressionModel | float
    gram_sizes: tuple[int, ...]
    slots: int

    @classmethod
    def train(
        cls,
        labelled_df: DataFrame,
        ngram_sizes: Sequence[int] = (3, 4, 5),
        n_features: int = 1 << 16,
        penalty: float = 0.01,
        url_column: str = "url",
        label_column: str = "blocked",
    ) -> "UrlModel":
        """Fit on URLs labelled 1 (block) or 0 (allow), ignoring other labels. With no positives, every URL scores 0."""
        url = sanitize_text(url_column)
        ngrams = _extract_ngrams(extract_host(url), extract_path(url), ngram_sizes)
        df = labelled_df.select(
            ngrams.alias("grams"), F.col(label_column).cast("double").alias("label")
        )
        df = df.filter("label IN (0, 1)")
        labels = [row.label for row in df.select("label").distinct().collect()]
        if len(labels) < 2:
            return cls(max(labels, default=0.0), tuple(ngram_sizes), n_features)
        hashed_df = HashingTF(
            inputCol="grams", outputCol="features", numFeatures=n_features, binary=True
        ).transform(df)
        estimator = LogisticRegression(
            regParam=penalty, standardization=False, family="binomial", tol=1e-5
        )
        return cls(estimator.fit(hashed_df), tuple(ngram_sizes), n_features)

    def with_block_score(self, df: DataFrame) -> DataFrame:
        """Add ``block_score``, from 0 to 1, to a DataFrame with ``host`` and ``path`` columns."""
        if isinstance(self.regression, float):
            return df.withColumn("block_score", F.lit(self.regression))
        ngrams, features, probs = (
            unique_column_name(df, prefix)
            for prefix in ("grams", "features", "chances")
        )
        hasher = HashingTF(
            inputCol=ngrams, outputCol=features, numFeatures=self.slots, binary=True
        )
        regression = (
            self.regression.copy().setFeaturesCol(features).setProbabilityCol(probs)
        )
        hashed_df = hasher.transform(
            df.withColumn(
                ngrams, _extract_ngrams(F.col("host"), F.col("path"), self.gram_sizes)
            )
        )
        scored_df = (
            regression.setRawPredictionCol("").setPredictionCol("").transform(hashed_df)
        )
        return scored_df.withColumn(
            "block_score", vector_to_array(F.col(probs))[1]
        ).drop(ngrams, features, probs)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``block_score``, ``rule`` and ``verdict`` (``allow`` or ``block``) to every row.

    The longest matching rule takes precedence; ties prefer the longer host, then ``block``. If no rule matches,
    ``rule`` is null and the URL is blocked if its score exceeds ``threshold``. A null URL, or one without ``://``,
    has an empty host and path.
    """
    url = sanitize_text(url_column)
    host = F.col("host")
    path = F.col("path")
    scored_df = model.with_block_score(
        pages.withColumns({"host": extract_host(url), "path": extract_path(url)})
    )

    def apply_rule(rule: UrlRule) -> Column:
        matches = F.concat(F.lit("."), host).endswith(
            f".{rule.host.lower()}"
        ) & path.startswith(rule.path)
        return F.when(
            matches,
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )

    ranked = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    model_verdict = F.when(F.col("block_score") > threshold, "block").otherwise("allow")
    fallback = F.struct(
        F.lit(None).cast("string").alias("rule"), model_verdict.alias("verdict")
    )
    decision = F.coalesce(*map(apply_rule, ranked), fallback)
    return scored_df.withColumns({"rule": decision.rule, "verdict": decision.verdict})


def _extract_ngrams(host: Column, path: Column, sizes: Sequence[int]) -> Column:
    """Extract overlapping host and path n-grams, tagged by URL part. A regex lookahead finds them in linear time."""

    def extract_tagged_ngrams(tag: str, part: Column) -> Column:
        padded = F.concat(F.lit("^"), F.lower(part), F.lit("$"))
        ngrams = F.concat(
            *(
                F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{size}}}))"), 1)
                for size in sizes
            )
        )
        return F.transform(ngrams, lambda ngram: F.concat(F.lit(tag), ngram))

    return F.concat(extract_tagged_ngrams("h", host), extract_tagged_ngrams("p", path))
