"""lakeferry: move tables from an operational database through a Parquet lake into an
analytical store, finish interrupted loads, and reconcile the three tiers, as Spark jobs.

Layout:

* ``functions``  column expressions: type mapping, naming rules, statuses, sizing rules.
* ``sources``    where tables live: the service's own metadata tables, catalog-backed
                 lake and target stores, and JDBC / folder sources.
* ``operators``  DataFrame-to-DataFrame building blocks (catalog, profile, schema,
                 resume, reconcile, run history, models).
* ``plans``      end-to-end jobs built from the operators (stage, load, resume, migrate).
* ``streaming``  Structured Streaming versions of staging, resuming and run monitoring.
* ``reports``    one function per report or job with the signature ``(spark, folder)``.
"""

__version__ = "0.1.0"
