"""salesmart: a retail sales warehouse and KPI engine on Apache Spark.

The library turns raw order-line deliveries into a checked star schema and
computes the KPI reports and dashboard tables built on it.  Every job is a
function from DataFrames (or a folder of input tables) to a DataFrame, written
with the DataFrame API so Catalyst plans the scans, joins and shuffles.

Packages:

* ``sources``   - typed readers for the input tables and the CSV delivery parser
* ``functions`` - column expressions: date keys, exact rounding, percent change
* ``operators`` - reusable relational steps: latest versions, surrogate keys,
                  size-checked broadcast, period comparison, audits
* ``plans``     - the jobs: staging, dimensions, fact, warehouse build, reports,
                  dashboard tables, approximate and model-based analytics
* ``streaming`` - Structured Streaming versions of ingest and running totals
* ``sinks``     - snapshot publishing that never deletes earlier output
"""

__version__ = "0.1.0"
