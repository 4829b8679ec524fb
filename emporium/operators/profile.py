"""Distributed profiling of any table.

A profile describes each column: its position, the table's row count, the
type its text values would convert to, missing values, exact distinct
values and whether it could serve as a key; and each table: its shape,
surplus duplicate rows and a ten-row sample.

Every row is unpivoted into (position, value) cells.  Types and missing
values need one plain aggregate over them.  Distinct values are counted by
grouping cells per value with map-side combining, so a value that fills a
third of a column is combined locally in every task before anything is
shuffled.  Long values take part as digests: what is shuffled depends on how
many distinct values there are, not on how long they are.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.functions.cleaning import TIMESTAMP_PATTERN, quote

# Inferred types, in the order they are tried.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DOUBLE_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INFERRED_TYPES = ("int", "bigint", "double", "timestamp")

# Characters of a SHA-1 digest.  Values that long are compared by digest, so none equals the digest of another.
DIGEST_LENGTH = 40

COLUMNS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("position", T.IntegerType()),
    ]
)


def _union(frames) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def column_list(spark: SparkSession, table_name: str, df: DataFrame) -> DataFrame:
    """(table_name, column_name, position) from the schema; read from metadata only."""
    rows = [(table_name, c, i + 1) for i, c in enumerate(df.columns)]
    return spark.createDataFrame(rows, COLUMNS_SCHEMA)


def _fails(value: str) -> str:
    """Bits of the inferable types, in their order, that the text ``value`` does not convert to."""
    text = f"trim({value})"
    integral = f"{text} RLIKE r'{INTEGER_PATTERN}'"
    converts = {
        "int": f"{integral} AND try_cast({text} AS int) IS NOT NULL",
        "bigint": f"{integral} AND try_cast({text} AS bigint) IS NOT NULL",
        "double": f"{text} RLIKE r'{DOUBLE_PATTERN}'",
        "timestamp": f"{text} RLIKE r'{TIMESTAMP_PATTERN}' AND try_cast({text} AS timestamp_ntz) IS NOT NULL",
    }
    return " | ".join(f"if({converts[name]}, 0, {1 << bit})" for bit, name in enumerate(INFERRED_TYPES))


def _is_long(value: str) -> str:
    return f"octet_length({value}) >= {DIGEST_LENGTH}"


def _short(value: str) -> str:
    """``value``, or its digest if it is long; equal for equal values only."""
    return f"if({_is_long(value)}, sha1({value}), {value})"


def _cells(df: DataFrame) -> DataFrame:
    """(position, value), one row per row and column."""
    cells = ", ".join(
        f"named_struct('position', {i + 1}, 'value', CAST({quote(c)} AS string))" for i, c in enumerate(df.columns)
    )
    return df.selectExpr(f"inline(array({cells}))")


def _per_column(spark: SparkSession, table_name: str, df: DataFrame, counted: DataFrame, counts: tuple[str, ...]) -> DataFrame:
    """``counted`` by column name, with the type that follows from ``fails``."""
    inferred = " ".join(f"WHEN fails & {1 << bit} = 0 THEN '{name}'" for bit, name in enumerate(INFERRED_TYPES))
    # Every column of a table has one cell per row, so each column's cell
    # count is the row count; a column of an empty table has no cells.
    return (
        column_list(spark, table_name, df)
        .join(counted, "position", "left")
        .selectExpr(
            "table_name",
            "column_name",
            "position",
            *[f"CAST(coalesce({name}, 0) AS bigint) AS {name}" for name in counts],
            f"CASE WHEN fails IS NULL THEN 'string' {inferred} ELSE 'string' END AS inferred_type",
        )
    )


def column_types(spark: SparkSession, table_name: str, df: DataFrame) -> DataFrame:
    """Per column: position, row_count, missing_count, inferred_type; no value is shuffled.

    ``inferred_type`` is the first of int, bigint, double and timestamp that
    every non-NULL value converts to (ignoring surrounding spaces), else
    string; an empty table or an all-NULL column is string.
    """
    counted = _cells(df).groupBy("position").agg(
        F.expr("count(1) AS row_count"),
        F.expr("count_if(value IS NULL) AS missing_count"),
        F.expr(f"bit_or(CASE WHEN value IS NOT NULL THEN {_fails('value')} END) AS fails"),
    )
    return _per_column(spark, table_name, df, counted, ("row_count", "missing_count"))


def column_stats(spark: SparkSession, table_name: str, df: DataFrame) -> DataFrame:
    """What :func:`column_types` returns, and unique_count: the exact number of distinct non-NULL values.

    Values are compared exactly as text.  A short value is tried for its type
    once, after the grouping; a long one before it becomes a digest.
    """
    per_value = (
        _cells(df)
        .selectExpr("position", f"{_short('value')} AS value", f"CASE WHEN {_is_long('value')} THEN {_fails('value')} END AS long_fails")
        .groupBy("position", "value")
        .agg(F.expr("count(1) AS n"), F.expr("max(long_fails) AS long_fails"))
    )
    counted = per_value.groupBy("position").agg(
        F.expr("sum(n) AS row_count"),
        F.expr("sum(CASE WHEN value IS NULL THEN n ELSE 0 END) AS missing_count"),
        F.expr("count(value) AS unique_count"),
        F.expr(f"bit_or(CASE WHEN value IS NOT NULL THEN coalesce(long_fails, {_fails('value')}) END) AS fails"),
    )
    return _per_column(spark, table_name, df, counted, ("row_count", "missing_count", "unique_count"))


def profile_shape(spark: SparkSession, table_name: str, df: DataFrame) -> DataFrame:
    """Row count, column count and ordered column names of one table."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"),
        "row_count",
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        F.lit(", ".join(df.columns)).alias("column_names"),
    )


def profile_types(stats: DataFrame) -> DataFrame:
    """(table_name, column_name, position, inferred_type) from :func:`column_types` or :func:`column_stats`."""
    return stats.select("table_name", "column_name", "position", "inferred_type")


def profile_missing(stats: DataFrame) -> DataFrame:
    """Columns with NULLs: count and percent of rows (2 places, half to even)."""
    return (
        stats.where(F.col("missing_count") > 0)
        .select("table_name", "column_name", "missing_count", missing_percent().alias("missing_percent"), "position")
        .orderBy("table_name", "position")
        .drop("position")
    )


def missing_percent() -> Column:
    """Percent of rows missing, in doubles, rounded half to even to two places.

    The share is computed as missing / rows * 100 in double precision and
    rounded the way array libraries round decimals (scale by 100, round half
    to even, scale back), so 49 of 4000 rows gives 1.23.
    """
    share = F.col("missing_count") / F.col("row_count") * 100
    return F.rint(share * 100) / 100


def profile_cardinality(stats: DataFrame) -> DataFrame:
    """Exact distinct non-NULL values per column, with the table's row count."""
    return stats.select("table_name", "column_name", "unique_count", F.col("row_count").alias("total_rows"))


def candidate_key_flag() -> Column:
    """True when a column has no NULL and no repeated value (all columns of an empty table)."""
    return (F.col("missing_count") == 0) & (F.col("unique_count") == F.col("row_count"))


def profile_candidate_keys(stats: DataFrame) -> DataFrame:
    """Single columns with no NULL and no repeated value."""
    return stats.where(candidate_key_flag()).select("table_name", "column_name")


def profile_duplicate_rows(table_name: str, df: DataFrame) -> DataFrame:
    """Surplus full-row copies: rows minus distinct rows (NULL equals NULL)."""
    texts = [_short(quote(c)) if kind == "string" else quote(c) for c, kind in df.dtypes]
    groups = df.groupBy(*map(F.expr, texts)).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows")).select(
        F.lit(table_name).alias("table_name"), "duplicate_rows"
    )


def _first_files(df: DataFrame, n: int) -> DataFrame:
    """``df`` cut to as many of its first files, by name, as hold ``n`` rows."""
    files = sorted(unquote(file.rsplit("/", 1)[-1]) for file in df.inputFiles())
    taken = 1
    while taken < len(files):
        first = df.where(F.col("_metadata.file_name").isin(files[:taken]))
        if first.limit(n).count() == n:
            return first
        taken *= 2
    return df


def _stored_order(df: DataFrame, n: int) -> tuple[DataFrame, list[Column]]:
    """The first files of ``df`` with columns that give the stored order; all of ``df`` if it is no stored table."""

    def with_place(table: DataFrame) -> DataFrame:
        return table.select("*", F.col("_metadata.file_name").alias("__file"), F.col("_metadata.row_index").alias("__row"))

    try:
        with_place(df).schema
    except AnalysisException:
        return df.withColumn("__row", F.monotonically_increasing_id()), [F.col("__row")]
    return with_place(_first_files(df, n)).where(F.col("__row") < n), [F.col("__file"), F.col("__row")]


def profile_sample(table_name: str, df: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows in stored order, each as an array of text values.

    The order comes from file names and each file's row index.  Only the first
    files are read, and only their first ``n`` rows get past the scan.
    """
    ordered, order_columns = _stored_order(df, n)
    values = F.array(*[F.col(quote(c)).cast("string") for c in df.columns])
    top = ordered.select(*order_columns, values.alias("row_values")).orderBy(*order_columns).limit(n)
    return top.select(
        F.lit(table_name).alias("table_name"),
        F.row_number().over(_whole_order(order_columns)).cast("int").alias("row_number"),
        "row_values",
    )


def _whole_order(order_columns: list[Column]):
    from pyspark.sql import Window

    # The window sees at most n rows: the limit above has already cut them.
    return Window.orderBy(*order_columns)


def dataset_profile(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, column) of every table with all column statistics."""
    parts = []
    for name, df in tables.items():
        stats = column_stats(spark, name, df)
        dupes = profile_duplicate_rows(name, df)
        parts.append(
            stats.join(dupes, "table_name", "left").select(
                "table_name",
                "column_name",
                "position",
                "row_count",
                "inferred_type",
                "missing_count",
                F.when(F.col("missing_count") > 0, missing_percent()).otherwise(F.lit(0.0)).alias("missing_percent"),
                "unique_count",
                "duplicate_rows",
                candidate_key_flag().alias("is_candidate_key"),
            )
        )
    return _union(parts)
