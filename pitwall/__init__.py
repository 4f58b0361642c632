"""pitwall: a Spark-native ETL and reporting library for motor-racing results.

Raw circuit, race, team, driver, result, pit-stop, lap and qualifying datasets are
loaded into typed, audited processed tables; those are joined into reporting tables
(race results, season standings, scored results) and analysed for dominance, rank
and season trends.  Change feeds of results support upserts, deletes, time travel,
rollback and retention as ordinary DataFrame operators, and incremental loads run
as batch jobs or Structured Streaming queries.

Layout:

* ``sources``   dataset specs, file readers and writers, catalog helpers
* ``functions`` column expressions shared by the jobs
* ``operators`` deduplication, ranking, running totals and keyed change-feed operators
* ``plans``     the jobs: ingestion, reporting marts, analysis, lap and pit reports,
                change-feed and incremental jobs
* ``streaming`` Structured Streaming jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
