"""Incident analytics on Spark.

Decodes coded incident records against their code tables, counts them by time,
place and category, computes city rates per 1,000 residents, builds the tables
behind dashboard charts and maps, geocodes places, and keeps a curated
one-row-per-report table up to date from batch or streaming submissions.

Subpackages:

* ``functions`` - column expressions (month, year, population, addresses, map cells)
* ``sources`` - reading and writing tables, delimited files and reports
* ``operators`` - reusable DataFrame operators (decode, count, rank, zero-fill, geo, audits)
* ``plans`` - the named reports and views composed from the operators
* ``streaming`` - Structured Streaming jobs over arriving submission files
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
