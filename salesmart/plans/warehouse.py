"""Full refresh of the star schema and publication of the BI extract.

Order of work: current lines (only lines delivered again are compared, once) -> NULL audit ->
postal repair (each build repeats this small join on the columns it reads, which costs
less than writing all lines) -> calendar, six dimensions -> fact -> written as a new run -> quality gate and row reconciliation on the written
tables -> published only when the blocking checks pass.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.together import run_together
from salesmart.plans import dimensions as dims
from salesmart.plans.facts import Star, sales_fact, wide_extract
from salesmart.plans.quality import (GATE_CHECKS, blocking_failures, null_geography_audit, quality_gate,
                                     row_reconciliation)
from salesmart.plans.staging import repair_postal_codes, staging_versions
from salesmart.schemas import WIDE_EXTRACT_COLUMNS
from salesmart.sinks.snapshots import new_run_id, publish, run_path, write_new, write_tables
from salesmart.sources.tables import InputTables

# Every failed check stops publication unless the caller names fewer.  Text-length
# and range findings are about declared types narrower than the stored ones, so a
# caller may choose to let only broken keys stop it.
KEY_CHECKS = ("primary_key",)


class PublishRefused(RuntimeError):
    """Raised when blocking quality checks fail."""


@dataclass(frozen=True)
class StarBuild:
    current: DataFrame
    quarantine: DataFrame
    null_geography: DataFrame
    repaired: DataFrame
    star: Star


def build_star(spark: SparkSession, inputs: InputTables, calendar_start: str = dims.CALENDAR_START,
               calendar_end: str = dims.CALENDAR_END, postal_fixes: DataFrame | None = None,
               audited: Callable[[DataFrame], object] | None = None) -> StarBuild:
    """Build (lazily, apart from checkpoints) all eight warehouse tables.

    ``audited`` receives the audit of incomplete places before any dimension is built.
    """
    versions = staging_versions(inputs.order_lines)
    current = versions.current
    null_geography = null_geography_audit(current)
    if audited:
        audited(null_geography)
    fixes = postal_fixes if postal_fixes is not None else inputs.postal_fixes
    repaired = repair_postal_codes(current, fixes)
    geography, shipping, customers, products, discounts = run_together(spark, [
        lambda: dims.geography_dim(repaired, inputs.region_managers),
        lambda: dims.shipping_dim(repaired),
        lambda: dims.customer_dim(repaired),
        lambda: dims.product_dim(repaired),
        lambda: dims.discount_dim(repaired),
    ])
    fact = sales_fact(repaired, inputs.returned_orders, geography, shipping, customers, products, discounts)
    star = Star(
        calendar_dim=dims.calendar_dim(spark, calendar_start, calendar_end),
        geography_dim=geography, shipping_dim=shipping, customer_dim=customers,
        product_dim=products, discount_dim=discounts,
        order_status_dim=dims.order_status_dim(spark), sales_fact=fact)
    return StarBuild(current, versions.quarantine, null_geography, repaired, star)


@dataclass(frozen=True)
class RefreshResult:
    run_id: str
    root: str
    star: Star
    gate: DataFrame
    reconciliation: DataFrame
    row_counts: DataFrame
    published: bool


def full_refresh(spark: SparkSession, inputs: InputTables, root: str,
                 calendar_start: str = dims.CALENDAR_START, calendar_end: str = dims.CALENDAR_END,
                 postal_fixes: DataFrame | None = None,
                 blocking: tuple[str, ...] = GATE_CHECKS) -> RefreshResult:
    """Rebuild the warehouse into a new run under ``root`` and publish it if the gate allows."""
    run_id = new_run_id()
    build = build_star(spark, inputs, calendar_start, calendar_end, postal_fixes,
                       audited=lambda audit: write_new(audit, run_path(root, run_id, "_audit_null_geography")))
    write_tables(spark, root, run_id, {"_quarantine_versions": build.quarantine, **build.star.tables()})
    star = Star(**{name: spark.read.parquet(run_path(root, run_id, name)) for name in build.star.tables()})
    write_tables(spark, root, run_id, {"_quality_gate": quality_gate(star),
                                       "_row_reconciliation": row_reconciliation(build.current, star.sales_fact)})
    gate = spark.read.parquet(run_path(root, run_id, "_quality_gate"))
    failed = blocking_failures(gate, blocking)
    if failed == 0:
        publish(spark, root, run_id)
    counts = reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        for name, df in star.tables().items()])
    return RefreshResult(run_id, root, star, gate,
                         spark.read.parquet(run_path(root, run_id, "_row_reconciliation")),
                         counts, failed == 0)


def pass_gate(spark: SparkSession, gate: DataFrame, root: str, run_id: str, blocking: tuple[str, ...]) -> None:
    """Write the findings of the quality gate into a run; raise :class:`PublishRefused` when a blocking check failed."""
    path = write_new(gate, run_path(root, run_id, "_quality_gate"))
    failed = blocking_failures(spark.read.schema(gate.schema).parquet(path), blocking)
    if failed:
        raise PublishRefused(f"{failed} blocking quality checks failed; see {path}")


def publish_extract(spark: SparkSession, extract: DataFrame, gate: DataFrame, root: str,
                    blocking: tuple[str, ...] = GATE_CHECKS) -> DataFrame:
    """Write the extract partitioned by ``year_month`` as a new run, publish it, read it back.

    The findings of the quality gate are written into the run first.  When a
    blocking check failed, nothing else is, and :class:`PublishRefused` is raised.
    """
    run_id = new_run_id()
    pass_gate(spark, gate, root, run_id, blocking)
    path = write_new(extract.select(*WIDE_EXTRACT_COLUMNS), run_path(root, run_id, "wide_extract"),
                     partition_by=["year_month"])
    publish(spark, root, run_id)
    return read_extract(spark, path, extract.schema)


def read_extract(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a published extract folder with its declared schema and column order."""
    return spark.read.schema(schema).parquet(path).select(*WIDE_EXTRACT_COLUMNS)


__all__ = ["GATE_CHECKS", "KEY_CHECKS", "PublishRefused", "StarBuild", "build_star",
           "full_refresh", "publish_extract", "wide_extract", "read_extract", "sales_fact"]


def register_star_views(star: Star, prefix: str = "dw_") -> list[str]:
    """Expose the warehouse tables to Spark SQL as temporary views (``dw_sales_fact`` ...)."""
    names = []
    for name, df in star.tables().items():
        df.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names
