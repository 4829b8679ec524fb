"""Data-quality checks on raw tables and declared tests on every layer.

Every check returns rows, never raises on its own: the raw checks give
``(table_name, ..., failures, passed)`` and the declared tests
``(relation, column_name, failures, passed)``.  :func:`enforce` turns a
report into a pass or a failure for the build.

The raw checks and the declared tests treat blanks differently on purpose:
a raw *required* value fails when it is NULL, empty or only spaces, while a
declared *not-null* test fails on NULL only.  Raw key checks compare values
untrimmed and let NULL keys form a group; declared *unique* tests ignore
NULLs.

All counts for one table are fused into one aggregation, so each table is
scanned once per kind of check, and results of all tables are a single
union that Spark plans and runs as one job.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.contracts import RAW_FOREIGN_KEYS, RAW_TABLES, ForeignKey, TableContract
from emporium.functions.cleaning import blank_sql, quote


class QualityGateError(RuntimeError):
    """Raised when a quality report contains a failed check."""


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _passed(df: DataFrame) -> DataFrame:
    return df.withColumn("passed", F.expr("coalesce(failures = 0, false)"))


def _count_matches(df: DataFrame, conditions: dict[str, str]) -> DataFrame:
    """One row: for each name, the number of rows where its SQL condition holds."""
    return df.selectExpr(*[f"count_if({cond}) AS {quote(name)}" for name, cond in conditions.items()])


def _long(wide: DataFrame, label_columns: dict[str, str], names: list[str], name_column: str) -> DataFrame:
    """Turn a one-row frame of counts into one row per name."""
    pairs = ", ".join(f"'{n}', CAST({quote(n)} AS bigint)" for n in names)
    labels = [f"'{value}' AS {column}" for column, value in label_columns.items()]
    return wide.selectExpr(*labels, f"stack({len(names)}, {pairs}) AS ({name_column}, failures)")


# Raw checks ----------------------------------------------------------------------
SCHEMA_CHECK = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("failures", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


def check_schema(
    spark: SparkSession,
    tables: dict[str, DataFrame | None],
    contracts: tuple[TableContract, ...] = RAW_TABLES,
) -> DataFrame:
    """Each table exists and its ordered column names equal its contract.

    Types are not compared; names compare case-sensitively.  This reads
    only schemas, never data.
    """
    rows = []
    for contract in contracts:
        df = tables.get(contract.name)
        ok = df is not None and tuple(df.columns) == contract.columns
        rows.append((contract.name, 0 if ok else 1, ok))
    return spark.createDataFrame(rows, SCHEMA_CHECK)


def check_required(
    tables: dict[str, DataFrame], contracts: tuple[TableContract, ...] = RAW_TABLES
) -> DataFrame:
    """Rows whose required column is NULL, empty or only spaces, per (table, column)."""
    parts = []
    for contract in contracts:
        if not contract.required or contract.name not in tables:
            continue
        wide = _count_matches(tables[contract.name], {c: blank_sql(c) for c in contract.required})
        parts.append(_long(wide, {"table_name": contract.name}, list(contract.required), "column_name"))
    return _passed(_union(parts).select("table_name", "column_name", "failures"))


def duplicated_groups(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """One row with ``failures``: the number of key values found on more than one row.

    Values compare exactly.  NULL keys form one group.
    The grouping combines counts map-side, so a hot key is never gathered
    in one task.
    """
    return df.groupBy(*key).agg(F.expr("count(1) AS n")).selectExpr("count_if(n > 1) AS failures")


def check_unique_keys(
    tables: dict[str, DataFrame], contracts: tuple[TableContract, ...] = RAW_TABLES
) -> DataFrame:
    """Duplicated key groups per declared raw key, composite keys included."""
    parts = []
    for contract in contracts:
        if contract.name not in tables:
            continue
        for key in contract.unique:
            parts.append(
                duplicated_groups(tables[contract.name], key).select(
                    F.lit(contract.name).alias("table_name"),
                    F.lit(", ".join(key)).alias("key_columns"),
                    "failures",
                )
            )
    return _passed(_union(parts))


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """One row with ``failures``: child rows whose value matches no parent value.

    Values compare exactly.  A NULL, empty or space-only child value is not an orphan.
    Repeated child rows count each time.
    """
    keep = f"NOT {blank_sql(column)}"
    # Child rows are counted per key first (combined map-side), so the
    # anti-join sees one row per distinct key and a hot key never fills a task.
    per_key = child.where(keep).groupBy(F.col(column).alias("__child_key")).agg(F.expr("count(1) AS rows"))
    keys = parent.selectExpr(f"{quote(parent_column)} AS __parent_key")
    orphans = per_key.join(keys, F.col("__child_key") == F.col("__parent_key"), "left_anti")
    return orphans.selectExpr("CAST(coalesce(sum(rows), 0) AS bigint) AS failures")


def check_orphans(
    tables: dict[str, DataFrame], relationships: tuple[ForeignKey, ...] = RAW_FOREIGN_KEYS
) -> DataFrame:
    """Raw child rows whose foreign key matches no parent row, per relationship."""
    parts = [
        orphan_rows(tables[fk.child], fk.column, tables[fk.parent], fk.parent_column).select(
            F.lit(fk.child).alias("child_table"),
            F.lit(fk.column).alias("child_column"),
            F.lit(fk.parent).alias("parent_table"),
            "failures",
        )
        for fk in relationships
        if fk.child in tables and fk.parent in tables
    ]
    return _passed(_union(parts))


# Declared tests ----------------------------------------------------------------------
@dataclass(frozen=True)
class Relationship:
    relation: str
    column: str
    parent: str
    parent_column: str


def _staged(name: str) -> str:
    return next(c.staged_name for c in RAW_TABLES if c.name == name)


def declared_not_null() -> list[tuple[str, str]]:
    """The declared not-null tests as (relation, column), in declaration order."""
    tests = [(c.name, col) for c in RAW_TABLES for col in c.required]
    tests += [(c.staged_name, col) for c in RAW_TABLES for col in c.required]
    tests += [
        ("int_orders_enriched", "order_id"),
        ("int_orders_enriched", "customer_id"),
        ("int_order_items_enriched", "order_id"),
        ("int_order_items_enriched", "order_item_id"),
        ("int_order_items_enriched", "product_id"),
        ("int_order_items_enriched", "seller_id"),
        ("dim_customers", "customer_id"),
        ("dim_customers", "customer_unique_id"),
        ("dim_products", "product_id"),
        ("dim_sellers", "seller_id"),
        ("dim_dates", "date_day"),
        ("fact_orders", "order_id"),
        ("fact_orders", "customer_id"),
        ("fact_orders", "order_purchase_date"),
        ("fact_order_items", "order_item_key"),
        ("fact_order_items", "order_id"),
        ("fact_order_items", "order_item_id"),
        ("fact_order_items", "product_id"),
        ("fact_order_items", "seller_id"),
        ("fact_payments", "payment_key"),
        ("fact_payments", "order_id"),
        ("fact_payments", "payment_sequential"),
        ("fact_payments", "payment_type"),
    ]
    return tests


def declared_unique() -> list[tuple[str, str]]:
    """The declared unique tests as (relation, column)."""
    single = [(c.name, key[0]) for c in RAW_TABLES for key in c.unique if len(key) == 1]
    tests = single + [(_staged(name), col) for name, col in single]
    tests += [
        ("int_orders_enriched", "order_id"),
        ("dim_customers", "customer_id"),
        ("dim_products", "product_id"),
        ("dim_sellers", "seller_id"),
        ("dim_dates", "date_day"),
        ("fact_orders", "order_id"),
        ("fact_order_items", "order_item_key"),
        ("fact_payments", "payment_key"),
    ]
    return tests


def declared_relationships() -> list[Relationship]:
    """The declared star-schema relationships."""
    return [
        Relationship("fact_orders", "customer_id", "dim_customers", "customer_id"),
        Relationship("fact_orders", "order_purchase_date", "dim_dates", "date_day"),
        Relationship("fact_orders", "order_delivered_customer_date", "dim_dates", "date_day"),
        Relationship("fact_order_items", "order_id", "fact_orders", "order_id"),
        Relationship("fact_order_items", "product_id", "dim_products", "product_id"),
        Relationship("fact_order_items", "seller_id", "dim_sellers", "seller_id"),
        Relationship("fact_order_items", "shipping_limit_date_day", "dim_dates", "date_day"),
        Relationship("fact_payments", "order_id", "fact_orders", "order_id"),
    ]


def test_not_null(relations: dict[str, DataFrame], tests: list[tuple[str, str]] | None = None) -> DataFrame:
    """NULL count per declared (relation, column); blanks are not NULL."""
    tests = declared_not_null() if tests is None else tests
    by_relation: dict[str, list[str]] = {}
    for relation, column in tests:
        by_relation.setdefault(relation, []).append(column)
    parts = []
    for relation, columns in by_relation.items():
        wide = _count_matches(relations[relation], {c: f"{quote(c)} IS NULL" for c in columns})
        parts.append(_long(wide, {"relation": relation}, columns, "column_name"))
    return _passed(_union(parts).select("relation", "column_name", "failures"))


def _tagged(relations: dict[str, DataFrame], number: int, relation: str, column: str, *extra: str) -> DataFrame:
    """The non-NULL values of one column as text, marked with the number of the test that reads them."""
    key = quote(column)
    return relations[relation].where(f"{key} IS NOT NULL").selectExpr(f"{number} AS test", f"CAST({key} AS string) AS key", *extra)


def _by_test(spark: SparkSession, failures: DataFrame, tests: list[tuple], names: str) -> DataFrame:
    """One row per test with its failures; a test without any values has none."""
    declared = spark.createDataFrame([(number, *test) for number, test in enumerate(tests)], f"test int, {names}")
    found = declared.join(failures, "test", "left").withColumn("failures", F.expr("coalesce(failures, 0L)"))
    return _passed(found.drop("test"))


def test_unique(relations: dict[str, DataFrame], tests: list[tuple[str, str]] | None = None) -> DataFrame:
    """Repeated non-NULL values per declared (relation, column), all counted in one grouping."""
    tests = declared_unique() if tests is None else tests
    keys = _union([_tagged(relations, number, *test) for number, test in enumerate(tests)])
    counts = keys.groupBy("test", "key").agg(F.expr("count(1) AS n"))
    failures = counts.groupBy("test").agg(F.expr("count_if(n > 1) AS failures"))
    return _by_test(keys.sparkSession, failures, tests, "relation string, column_name string")


def test_relationships(relations: dict[str, DataFrame], tests: list[Relationship] | None = None) -> DataFrame:
    """Non-NULL child values absent from the parent column, per declared relationship.

    Children and parents of all relationships meet in one grouping by key, which first combines
    equal keys within each task.
    """
    tests = declared_relationships() if tests is None else tests
    keys = _union(
        [_tagged(relations, n, t.relation, t.column, "1 AS children", "0 AS parents") for n, t in enumerate(tests)]
        + [_tagged(relations, n, t.parent, t.parent_column, "0 AS children", "1 AS parents") for n, t in enumerate(tests)]
    )
    met = keys.groupBy("test", "key").agg(F.expr("sum(children) AS children"), F.expr("max(parents) AS parents"))
    failures = met.groupBy("test").agg(F.expr("sum(if(parents = 0, children, 0L)) AS failures"))
    named = [(t.relation, t.column, f"{t.parent}.{t.parent_column}") for t in tests]
    return _by_test(keys.sparkSession, failures, named, "relation string, column_name string, parent string")


def declared_test_suite(relations: dict[str, DataFrame]) -> DataFrame:
    """All declared tests: not_null, unique and relationships, one row per test."""
    not_null = test_not_null(relations).select(F.lit("not_null").alias("test"), "*")
    unique = test_unique(relations).select(F.lit("unique").alias("test"), "*")
    related = test_relationships(relations).select(
        F.lit("relationships").alias("test"), "relation", "column_name", "failures", "passed"
    )
    return not_null.unionByName(unique).unionByName(related)


# Gate ----------------------------------------------------------------------------------
def failed_checks(report: DataFrame) -> list[dict]:
    """The failed rows of a report, brought to the driver (reports are small)."""
    return [row.asDict() for row in report.where(~F.col("passed")).collect()]


def enforce(report: DataFrame, stage: str) -> None:
    """Raise :class:`QualityGateError` when any row of ``report`` failed."""
    failed = failed_checks(report)
    if failed:
        preview = "; ".join(str(r) for r in failed)
        raise QualityGateError(f"{stage}: {len(failed)} check(s) failed: {preview}")
