"""gatehouse: residential-estate operations analytics on Apache Spark.

The package turns the data work of an estate-management backend (gate logs,
visitor passes, household cards, staff invites, join requests, issues,
announcements, notifications) into DataFrame jobs that run over every estate at
once. Layout:

* ``schema``      -- declared table schemas, value domains, keys and references.
* ``sources``     -- typed table loads, call-log and change-feed readers.
* ``functions``   -- reusable Column expressions (codes, formatting, ranking).
* ``operators``   -- pure DataFrame -> DataFrame operators.
* ``plans``       -- runnable jobs ``job(spark, location)`` that load tables,
                     apply operators with their business parameters and return
                     a result DataFrame (optionally writing snapshots).
* ``streaming``   -- Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
