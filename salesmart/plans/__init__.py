"""The jobs: staging, warehouse build, reports, dashboard tables, analytics."""
