"""DataFrame utilities shared by the text operators."""

import itertools
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.text import SLICE_BYTES, slice_by_bytes
from quotemill.sources.folders import materialize

# With a few numeric columns per row, the broadcast hash table takes tens of megabytes.
MAX_BROADCAST_ROWS = 500_000
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(column: str) -> Column:
    """Cast a column to valid UTF-8 text and replace nulls with the empty string, as all operators expect."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` references it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def unique_column_name(df: DataFrame, prefix: str = "work") -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in itertools.count()
        if (name := f"_{prefix}{suffix}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, evaluating it only once.

    Wrapping the struct in a generator stops Spark from pushing down filters on its fields, which would recompute it.
    """
    temp_column = unique_column_name(df)
    return _flatten_struct(
        df.withColumn(temp_column, F.explode(F.array(struct))), temp_column
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to about ``SLICE_BYTES``, unless the session already sets a limit.

    By default a batch holds up to 10,000 documents, and each task keeps several copies of it off-heap.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, SLICE_BYTES)


def map_slices(
    df: DataFrame, func: Callable[[Iterator], Iterator], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` over non-empty batches, sliced to bound the size of their ``text`` column."""
    limit_arrow_batches(df.sparkSession)

    def apply_to_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return func(
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"])
        )

    return df.mapInArrow(apply_to_slices, schema)


def map_column_slices(
    column: Column, data_type: str, start: Callable[[], Callable[[pa.Array], pa.Array]]
) -> Column:
    """Apply an Arrow function to a text or binary column in slices of bounded size.

    ``start`` is a factory, called once per task, that returns the function. Only this column is sent to Python.
    """
    limit_arrow_batches(SparkSession.active())

    @F.arrow_udf(data_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = start()
        for batch in batches:
            for row_slice in slice_by_bytes(batch):
                yield func(batch[row_slice])

    return apply_to_slices(column)


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    columns: tuple[str, str, str],
    limit: int,
    value_func: Callable[[str], Column] = F.col,
) -> DataFrame:
    """Sample up to ``limit`` labelled documents by id hash. ``columns`` names the id, text and label columns.

    Each output row has a sort ``key``, the ``label``, and a ``value`` computed by ``value_func`` from the text column
    (the text itself by default). Labels other than 0 and 1 are ignored. Rows are deduplicated by text, and
    conflicting labels resolve to 1.
    """
    id_column, text_column, label_column = columns
    texts_df = documents.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    sampled_labels_df = (
        labels.select(
            F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")
        )
        .filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(texts_df.select("id").distinct(), "id", "left_semi")
        .orderBy(F.xxhash64("id"), "id")
        .limit(limit)
    )
    example = F.struct(
        F.xxhash64("text").alias("key"), "label", value_func("text").alias("value")
    ).alias("measured")
    examples_df = texts_df.join(F.broadcast(sampled_labels_df), "id").select(
        "id", example
    )
    deduplicated_df = (
        examples_df.groupBy("id")
        .agg(F.max("measured").alias("measured"))
        .select("measured.*")
    )
    return deduplicated_df.groupBy("key").agg(
        F.max("label").alias("label"), F.first("value").alias("value")
    )


class Lookup:
    """A narrow, materialized lookup table with one row per key that chooses a safe join strategy for its size.

    Small tables are broadcast. If rows contain arrays, pass a per-row ``size`` to sum in place of the row count.
    """

    def __init__(self, table: DataFrame, purpose: str, size: Column | None = None):
        self.rows = materialize(table, purpose)
        self.size = (
            self.rows.count()
            if size is None
            else self.rows.agg(F.sum(size)).first()[0] or 0
        )
        self.is_small = self.size <= MAX_BROADCAST_ROWS

    def join(
        self,
        df: DataFrame,
        on: Mapping[str, str | Column],
        spread_by: str,
        how: str = "inner",
    ) -> DataFrame:
        """Join the lookup table's non-key columns onto ``df``, whose join keys may be skewed.

        ``on`` maps the table's keys to columns of ``df``. If the table is too large to broadcast, the join is salted
        with a hash of ``spread_by``, and each lookup row is replicated only for the salts that occur with its key.
        """
        if self.is_small:
            return _join_lookup(df, F.broadcast(self.rows), on, how)
        n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salted_keys = {**on, "_salt": F.pmod(F.xxhash64(spread_by), F.lit(n_salts))}
        distinct_keys_df = (
            df.select(*salted_keys.values()).toDF(*salted_keys).distinct()
        )
        return _join_lookup(
            df, distinct_keys_df.join(self.rows, list(on)), salted_keys, how
        )

    def attach(
        self, df: DataFrame, on: Mapping[str, str | Column], how: str = "left"
    ) -> DataFrame:
        """Join like :meth:`join` but without salting, for join keys that identify the rows of ``df``."""
        return _join_lookup(
            df, F.broadcast(self.rows) if self.is_small else self.rows, on, how
        )


def _join_lookup(
    df: DataFrame, table: DataFrame, on: Mapping[str, str | Column], how: str
) -> DataFrame:
    temp_column = unique_column_name(df)
    conditions = [
        F.col(temp_column)[key] == (F.col(value) if isinstance(value, str) else value)
        for key, value in on.items()
    ]
    joined_df = df.join(table.select(F.struct("*").alias(temp_column)), conditions, how)
    return (
        _flatten_struct(joined_df, temp_column, skip=list(on))
        if temp_column in joined_df.columns
        else joined_df
    )


def _flatten_struct(
    df: DataFrame, struct_column: str, skip: Sequence[str] = ()
) -> DataFrame:
    fields = [
        field for field in df.schema[struct_column].dataType.names if field not in skip
    ]
    return df.withColumns(
        {field: F.col(struct_column)[field] for field in fields}
    ).drop(struct_column)
