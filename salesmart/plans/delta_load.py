"""Bringing the star schema up to date with a delivery, without renumbering its dimensions.

A full refresh numbers dimension rows anew, which breaks every key that a
report or an export has kept.  Here a dimension row keeps its key for good and
only new descriptions get new keys, beyond those in use.  The fact is then
built on the extended dimensions, so a line that did not change keeps its row.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.keys import with_surrogate_key
from salesmart.operators.together import run_together
from salesmart.operators.versions import row_digest
from salesmart.plans import dimensions as dims
from salesmart.plans.delivery import MERGED_LINES_CTE
from salesmart.plans.facts import LOADABLE_LINES_CTE, Star, sales_fact
from salesmart.plans.quality import GATE_CHECKS, quality_gate
from salesmart.plans.staging import repair_postal_codes, staging_versions
from salesmart.plans.warehouse import pass_gate
from salesmart.sinks.snapshots import latest_published, new_run_id, publish, run_path, write_new
from salesmart.sources.tables import InputTables


def published_star(spark: SparkSession, root: str) -> Star:
    """The tables of the newest published refresh."""
    run = latest_published(spark, root)
    return Star(**{name: spark.read.parquet(run_path(root, run, name)) for name in Star.__dataclass_fields__})


def extend_dimension(known: DataFrame, wanted: DataFrame) -> DataFrame:
    """``known`` with the rows of ``wanted`` that it lacks, under keys beyond its own; the key is the first column."""
    key, *described = known.columns
    fresh = with_surrogate_key(wanted.select(*described).subtract(known.select(*described)), key, order_by=described)
    last = known.agg(F.max(key)).first()[0] or 0
    return known.unionByName(fresh.withColumn(key, F.col(key) + last))


def table_changes(table: str, before: DataFrame, after: DataFrame, match: list[str]) -> DataFrame:
    """One row: how many rows a table had, gained, changed and lost; rows are the same that agree in ``match``."""
    columns = before.columns
    of = lambda df, side: df.select(*match, *[
        (row_digest(columns) if side == name else F.lit(None).cast("long")).alias(name) for name in ("before", "after")])
    rows = of(before, "before").unionByName(of(after, "after")).groupBy(*match).agg(
        F.max("before").alias("before"), F.max("after").alias("after"))
    return rows.agg(
        F.count("before").alias("rows_before"), F.count_if(F.col("before").isNull()).alias("rows_added"),
        F.count_if(F.col("before") != F.col("after")).alias("rows_changed"),
        F.count_if(F.col("after").isNull()).alias("rows_removed"), F.count("after").alias("rows_after"),
    ).select(F.lit(table).alias("table_name"), "*")


def load_delta(spark: SparkSession, inputs: InputTables, root: str, blocking: tuple[str, ...] = GATE_CHECKS) -> DataFrame:
    """Publish the star of ``inputs`` under ``root``, keeping the keys published there; returns each table's changes."""
    before = published_star(spark, root)
    lines = repair_postal_codes(staging_versions(inputs.order_lines).current, inputs.postal_fixes)
    run_id = new_run_id()

    def write(name: str, df: DataFrame) -> DataFrame:
        return spark.read.schema(df.schema).parquet(write_new(df, run_path(root, run_id, name)))

    def extend(build: Callable[..., DataFrame], *sources: DataFrame) -> DataFrame:
        return write(build.__name__, extend_dimension(getattr(before, build.__name__), build(*sources)))

    builds = [(dims.geography_dim, lines, inputs.region_managers), (dims.shipping_dim, lines), (dims.customer_dim, lines),
              (dims.product_dim, lines), (dims.discount_dim, lines)]
    extended = run_together(spark, [partial(extend, *build) for build in builds])
    tables = {build.__name__: df for (build, *_), df in zip(builds, extended)}
    tables["sales_fact"] = write("sales_fact", sales_fact(lines, inputs.returned_orders, *tables.values()))
    for name in ("calendar_dim", "order_status_dim"):
        tables[name] = write(name, getattr(before, name))
    after = Star(**tables)
    pass_gate(spark, quality_gate(after), root, run_id, blocking)
    publish(spark, root, run_id)
    return reduce(DataFrame.unionByName, [
        table_changes(name, getattr(before, name), df, ["row_id"] if name == "sales_fact" else df.columns[1:])
        for name, df in after.tables().items()])


# DuckDB statement: descriptions stand for keys, since each key belongs to one description.
_DIMENSIONS = {"shipping_dim": dims.SHIPPING_DIM_SQL, "customer_dim": dims.CUSTOMER_DIM_SQL,
               "product_dim": dims.PRODUCT_DIM_SQL, "discount_dim": dims.DISCOUNT_DIM_SQL,
               "geography_dim": dims.GEOGRAPHY_DIM_SQL}


def _on_merged_lines(sql: str) -> str:
    return sql.replace("order_lines", "merged_lines")


STAR_SCHEMA_DELTA_LOAD_SQL = "WITH " + MERGED_LINES_CTE + """,
before AS (WITH """ + LOADABLE_LINES_CTE + """ SELECT * EXCLUDE (loaded_at) FROM loadable),
after AS (WITH """ + _on_merged_lines(LOADABLE_LINES_CTE) + """ SELECT * EXCLUDE (loaded_at) FROM loadable),
facts AS (
    SELECT count(b.row_id) AS rows_before, count(*) FILTER (b.row_id IS NULL) AS rows_added,
           count(*) FILTER (b IS DISTINCT FROM a AND a.row_id IS NOT NULL AND b.row_id IS NOT NULL) AS rows_changed,
           count(*) FILTER (a.row_id IS NULL) AS rows_removed, count(a.row_id) AS rows_after
    FROM before b FULL JOIN after a ON a.row_id = b.row_id
),
added AS (""" + "\nUNION ALL ".join(
    f"""SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql})) AS known,
    (SELECT count(*) FROM (({_on_merged_lines(sql)}) EXCEPT ({sql}))) AS fresh""" for name, sql in _DIMENSIONS.items()) + """
UNION ALL SELECT 'calendar_dim', DATE '2030-01-01' - DATE '2000-01-01' + 1, 0 UNION ALL SELECT 'order_status_dim', 2, 0)
SELECT 'sales_fact' AS table_name, * FROM facts
UNION ALL SELECT table_name, known, fresh, 0, 0, known + fresh FROM added
"""
