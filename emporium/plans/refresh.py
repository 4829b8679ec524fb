"""Whole warehouse runs: CSV exports to raw tables, checks, marts, tests and reports.

The stages of a refresh, in order, each stopping the run on failure:

1. :func:`write_raw` loads the nine CSV exports into a new raw run;
2. :func:`raw_quality_gate` runs the 51 raw checks against the new
   raw tables and their CSV files;
3. :func:`stage_tables` stores the nine staged tables, so a value in any
   column that does not convert stops the run;
4. :func:`build_star_schema` writes the seven marts from them into a new,
   uncommitted mart run;
5. the declared tests run over raw, staged, intermediate and mart
   relations, and only when all pass are raw, staged and mart tables
   committed, all at the same moment.

So readers always see the raw tables and marts of one run, the last that passed, wherever a later
one was stopped.  Only a failed check or test leaves the new raw tables next to the previous
marts, so that the rows at fault can be looked at.  Every stage
is a set of Spark jobs; only small reports (a row per check or per table)
reach the driver.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.contracts import CONTRACTS, MARTS, RAW_FOREIGN_KEYS, RAW_TABLES
from emporium.operators import models, quality, reports
from emporium.plans import catalog
from emporium.plans.build import Marts, Warehouse
from emporium.plans.catalog import ANALYTICS
from emporium.sources import csv
from emporium.sources.warehouse import Layer, Run, commit, only_refresh

RAW = "raw"
STAGED = "staged"
MART = "marts"
REPORTS = "reports"
DASHBOARD = "dashboard"


class StageFailed(RuntimeError):
    """A refresh stage failed; the message names the stage."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"stage {stage} failed: {cause}")
        self.stage = stage
        self.cause = cause


def _counts_frame(spark: SparkSession, counts: dict[str, int], first: str = "table_name") -> DataFrame:
    schema = T.StructType([T.StructField(first, T.StringType()), T.StructField("row_count", T.LongType())])
    return spark.createDataFrame(list(counts.items()), schema)


def csv_path(csv_dir: str, table: str) -> str:
    return f"{csv_dir.rstrip('/')}/{table}.csv"


# 1. Load ----------------------------------------------------------------------------------
def create_raw_tables(spark: SparkSession, root: str) -> Run:
    """Make the raw layer exist: nine empty text tables, unless a raw run is already committed.

    Existing data is never dropped; readers see empty tables before the first load.
    """
    layer = Layer(spark, root, RAW)
    current = layer.latest()
    if current is not None:
        return current
    run = layer.begin()
    for contract in RAW_TABLES:
        run.write(contract.name, spark.createDataFrame([], contract.raw_schema))
    run.commit()
    return run


def write_raw(spark: SparkSession, csv_dir: str, root: str) -> Run:
    """Load ``<table>.csv`` for the nine tables into a new raw run, not yet committed.

    Every file is checked for unclosed quotes, blank records and invalid UTF-8 before any
    table is written, and every record must have exactly the contracted
    number of fields.
    """
    create_raw_tables(spark, root)
    paths = {c.name: csv_path(csv_dir, c.name) for c in RAW_TABLES}
    csv.assert_well_formed(spark, list(paths.values()))
    run = Layer(spark, root, RAW).begin()
    for contract in RAW_TABLES:
        run.write(contract.name, csv.read_csv_table(spark, paths[contract.name], contract.columns))
    return run


def load_raw(spark: SparkSession, csv_dir: str, root: str) -> Run:
    """:func:`write_raw` and commit: all nine tables change at once, or none after a failure."""
    run = write_raw(spark, csv_dir, root)
    run.commit()
    run.publish(RAW)
    return run


def raw_csv_load(spark: SparkSession, csv_dir: str, root: str) -> DataFrame:
    """Load the nine CSV exports as one all-or-nothing refresh; (table_name, row_count)."""
    return _counts_frame(spark, load_raw(spark, csv_dir, root).row_counts)


# 2. Raw gate ------------------------------------------------------------------------------
def check_row_counts(spark: SparkSession, csv_dir: str, tables: dict[str, DataFrame | None]) -> DataFrame:
    """CSV records after the header against loaded rows, per table.

    A missing CSV file gives NULL records and fails; so does a missing table.
    """
    try:
        files = {p.rsplit("/", 1)[-1]: p for p in csv.list_csv_files(spark, csv_dir)}
    except csv.NoCsvFilesError:
        files = {}
    wanted = [files[f"{c.name}.csv"] for c in RAW_TABLES if f"{c.name}.csv" in files]
    result = spark.createDataFrame([(c.name,) for c in RAW_TABLES], "table_name string")
    if wanted:
        records = csv.record_counts(spark, wanted).selectExpr(
            "regexp_replace(file_name, '[.]csv$', '') AS table_name", "record_count AS csv_records"
        )
        result = result.join(records, "table_name", "left")
    else:
        result = result.withColumn("csv_records", F.lit(None).cast("bigint"))
    loaded = [
        df.selectExpr(f"'{name}' AS table_name", "count(1) AS table_rows")
        for name, df in tables.items()
        if df is not None
    ]
    if loaded:
        result = result.join(reduce(DataFrame.unionByName, loaded), "table_name", "left")
    else:
        result = result.withColumn("table_rows", F.lit(None).cast("bigint"))
    return result.selectExpr(
        "table_name",
        "csv_records",
        "table_rows",
        "coalesce(csv_records = table_rows, false) AS passed",
    )


def raw_quality_gate(spark: SparkSession, csv_dir: str, tables: dict[str, DataFrame | None]) -> DataFrame:
    """The 51 raw checks as one report: (check, table_name, columns, failures, passed).

    When a table or one of its required columns is missing, the checks that
    need it are reported as failed with NULL failures instead of erroring.
    """
    present = {n: df for n, df in tables.items() if df is not None}

    def usable(name: str, columns: tuple[str, ...]) -> bool:
        return name in present and all(c in present[name].columns for c in columns)

    parts = [
        quality.check_schema(spark, tables).selectExpr(
            "'schema' AS check", "table_name", "'' AS columns", "failures", "passed"
        ),
        check_row_counts(spark, csv_dir, tables).selectExpr(
            "'row_count' AS check",
            "table_name",
            "'' AS columns",
            "CASE WHEN csv_records IS NULL OR table_rows IS NULL THEN NULL ELSE abs(csv_records - table_rows) END AS failures",
            "passed",
        ),
    ]
    missing = []
    required_ok = {c.name: tuple(col for col in c.required if usable(c.name, (col,))) for c in RAW_TABLES}
    checkable = tuple(replace(c, required=required_ok[c.name]) for c in RAW_TABLES if required_ok[c.name])
    required = quality.check_required(present, checkable) if checkable else None
    for contract in RAW_TABLES:
        for col in contract.required:
            if col not in required_ok[contract.name]:
                missing.append(("required", contract.name, col))
    if required is not None:
        parts.append(required.selectExpr("'required' AS check", "table_name", "column_name AS columns", "failures", "passed"))
    unique_contracts = tuple(c for c in RAW_TABLES if all(usable(c.name, k) for k in c.unique) and c.unique)
    for contract in RAW_TABLES:
        if contract.unique and contract not in unique_contracts:
            missing += [("unique", contract.name, ", ".join(k)) for k in contract.unique]
    if unique_contracts:
        parts.append(
            quality.check_unique_keys(present, unique_contracts).selectExpr(
                "'unique' AS check", "table_name", "key_columns AS columns", "failures", "passed"
            )
        )
    fks = tuple(f for f in RAW_FOREIGN_KEYS if usable(f.child, (f.column,)) and usable(f.parent, (f.parent_column,)))
    missing += [("orphans", f.child, f.column) for f in RAW_FOREIGN_KEYS if f not in fks]
    if fks:
        parts.append(
            quality.check_orphans(present, fks).selectExpr(
                "'orphans' AS check", "child_table AS table_name", "child_column AS columns", "failures", "passed"
            )
        )
    if missing:
        parts.append(
            spark.createDataFrame(missing, "check string, table_name string, columns string").selectExpr(
                "check", "table_name", "columns", "CAST(NULL AS bigint) AS failures", "false AS passed"
            )
        )
    return reduce(DataFrame.unionByName, parts)


# 3. Build -------------------------------------------------------------------------------
def stage_tables(spark: SparkSession, raw: dict[str, DataFrame], root: str) -> Run:
    """Write the nine staged tables into a new staged run, not yet committed.

    Writing reads every column, so a value that does not convert fails the
    job here.  Each staged table keeps its raw table's row count.
    """
    wh = Warehouse(raw)
    run = Layer(spark, root, STAGED).begin()
    for name, df in wh.staged().items():
        run.write(name, df)
    return run


def staging_build(spark: SparkSession, raw: dict[str, DataFrame], root: str) -> DataFrame:
    """Store the nine staged tables; (relation, row_count)."""
    run = stage_tables(spark, raw, root)
    run.commit()
    return _counts_frame(spark, run.row_counts, "relation")


def build_star_schema(
    spark: SparkSession, raw: dict[str, DataFrame], root: str, staged: dict[str, DataFrame] | None = None
) -> tuple[Run, Warehouse]:
    """Write the seven marts into a new mart run, not yet committed.

    The order fact is written first and the customer dimension is built from
    the stored fact, so the enriched order view is computed once.
    """
    wh = Warehouse(raw, staged)
    run = Layer(spark, root, MART).begin()
    run.write("fact_orders", wh.fact_orders)
    run.write("dim_customers", models.dim_customers(wh.stg_customers, run.read("fact_orders")))
    for name in ("dim_products", "dim_sellers", "dim_dates", "fact_order_items", "fact_payments"):
        run.write(name, getattr(wh, name))
    return run, wh


def star_schema_build(spark: SparkSession, raw: dict[str, DataFrame], root: str) -> DataFrame:
    """Build, store and commit the seven marts; (table_name, row_count) in mart order.

    They are readable as ``analytics.<table>`` afterwards, and in this session by the bare name too.
    """
    run, _ = build_star_schema(spark, raw, root)
    run.commit()
    run.publish(ANALYTICS)
    Layer(spark, root, MART).register()
    return _counts_frame(spark, {name: run.row_counts[name] for name in MARTS})


def stored_relations(wh: Warehouse, run: Run) -> dict[str, DataFrame]:
    """Raw, staged and intermediate relations of ``wh`` with the marts stored in ``run``."""
    relations = {name: wh.raw[name] for name in wh.raw}
    relations.update(wh.staged())
    relations["int_orders_enriched"] = wh.int_orders_enriched
    relations["int_order_items_enriched"] = wh.int_order_items_enriched
    relations.update({name: run.read(name) for name in MARTS})
    return relations


def warehouse_catalog(spark: SparkSession, raw: dict[str, DataFrame], root: str) -> DataFrame:
    """Store raw tables and marts and make all 27 relations readable by name; see :func:`catalog.named_relations`."""
    stored = Layer(spark, root, RAW).begin()
    for contract in RAW_TABLES:
        stored.write(contract.name, raw[contract.name].select(*contract.columns))
    marts, _ = build_star_schema(spark, {name: stored.read(name) for name in CONTRACTS}, root)
    commit(stored, marts)
    catalog.publish_names(stored, marts)
    return catalog.named_relations(spark)


# 4. Reports ------------------------------------------------------------------------------
def analytical_reports(marts: Marts) -> dict[str, DataFrame]:
    """The seven analytical reports over the marts, by name."""
    return {
        "monthly_revenue": reports.monthly_revenue(marts.fact_order_items, marts.fact_orders, marts.dim_dates),
        "category_revenue": reports.category_revenue(marts.fact_order_items, marts.fact_orders, marts.dim_products),
        "top_sellers": reports.top_sellers(marts.fact_order_items, marts.fact_orders, marts.dim_sellers),
        "orders_by_state": reports.orders_by_state(marts.fact_orders, marts.dim_customers),
        "payments_by_type": reports.payments_by_type(marts.fact_payments, marts.fact_orders),
        "category_review_scores": reports.category_review_scores(
            marts.fact_order_items, marts.dim_products, marts.fact_orders
        ),
        "delivery_time_by_state": reports.delivery_time_by_state(marts.fact_orders, marts.dim_customers),
    }


def dashboard_results(marts: Marts) -> dict[str, DataFrame]:
    """The five dashboard results over the marts, by name."""
    return {
        "revenue_by_month": reports.revenue_by_month(marts.fact_orders, marts.fact_order_items),
        "top_categories": reports.top_categories(marts.fact_order_items, marts.fact_orders, marts.dim_products),
        "order_status_share": reports.order_status_share(marts.fact_orders),
        "payment_method_share": reports.payment_method_share(marts.fact_payments, marts.fact_orders),
        "delivery_performance": reports.delivery_performance(marts.fact_orders, marts.dim_customers),
    }


def store_results(spark: SparkSession, results: dict[str, DataFrame], root: str, layer: str, key: str) -> DataFrame:
    """Write each result as one ordered file in a new run of ``layer`` and commit it.

    Results have one row per month, category, state, status or payment type,
    so one file each keeps their row order for charting.
    """
    run = Layer(spark, root, layer).begin()
    for name, df in results.items():
        run.write(name, df.coalesce(1))
    run.commit()
    return _counts_frame(spark, run.row_counts, key)


def committed_marts(spark: SparkSession, root: str) -> Marts:
    tables = Layer(spark, root, MART).open()
    if not tables:
        raise RuntimeError(f"no committed mart run under {root}")
    return Marts(tables)


def analytics_report_run(spark: SparkSession, root: str) -> DataFrame:
    """Store the seven analytical reports from the committed marts; (report_name, row_count)."""
    return store_results(spark, analytical_reports(committed_marts(spark, root)), root, REPORTS, "report_name")


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Store the five dashboard results from the committed marts; (result_name, row_count)."""
    return store_results(spark, dashboard_results(committed_marts(spark, root)), root, DASHBOARD, "result_name")


# The whole refresh ---------------------------------------------------------------------------
def warehouse_refresh(spark: SparkSession, csv_dir: str, root: str) -> DataFrame:
    """One run from nine CSV files to tested marts, stopping at the first failing stage.

    Returns (layer, table_name, row_count) for the nine raw and seven mart
    tables.  A failure raises :class:`StageFailed` naming the stage; marts
    are committed only after the declared tests pass.  A second refresh of the
    same folder fails while this one runs.
    """
    with only_refresh(spark, root):
        return _refresh(spark, csv_dir, root)


def _refresh(spark: SparkSession, csv_dir: str, root: str) -> DataFrame:
    try:
        raw_run = write_raw(spark, csv_dir, root)
    except Exception as error:
        raise StageFailed("raw_csv_load", error) from error
    raw = {name: raw_run.read(name) for name in CONTRACTS}
    try:
        quality.enforce(raw_quality_gate(spark, csv_dir, raw), "raw_quality_gate")
    except Exception as error:
        _show_failed_rows(raw_run, error)
        raise StageFailed("raw_quality_gate", error) from error
    try:
        staged_run = stage_tables(spark, raw, root)
        staged = {name: staged_run.read(name) for name in staged_run.row_counts}
    except Exception as error:
        raise StageFailed("staging_build", error) from error
    try:
        mart_run, wh = build_star_schema(spark, raw, root, staged)
    except Exception as error:
        raise StageFailed("star_schema_build", error) from error
    try:
        quality.enforce(quality.declared_test_suite(stored_relations(wh, mart_run)), "declared_test_suite")
    except Exception as error:
        _show_failed_rows(raw_run, error)
        raise StageFailed("declared_test_suite", error) from error
    commit(raw_run, staged_run, mart_run)
    catalog.publish_names(raw_run, mart_run)
    rows = [(RAW, name, raw_run.row_counts[name]) for name in CONTRACTS]
    rows += [("mart", name, mart_run.row_counts[name]) for name in MARTS]
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")


def _show_failed_rows(raw_run: Run, error: Exception) -> None:
    """Make the raw tables current if a check failed on them, but not if the check itself could not run."""
    if isinstance(error, quality.QualityGateError):
        raw_run.commit()
        raw_run.publish(RAW)
