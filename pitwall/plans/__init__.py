"""The jobs: ingestion, reporting marts, analysis, lap and pit reports, change-feed jobs.

Each module holds pure ``DataFrame -> DataFrame`` transforms and, beside them, jobs
that take a Spark session and the folder of raw datasets and return the result.
Reference SQL for DuckDB, stating what a job returns, sits beside the code as
``.sql`` files; ``reference_sql`` loads them.
"""

from pitwall.plans.reference import reference_sql

__all__ = ["reference_sql"]
