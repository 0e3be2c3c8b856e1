"""batchwright: validate, clean and publish batches of tables with Spark.

The library is organised by what each piece does:

* ``functions``  - Column expressions (text cleanup, lookups, UTC days).
* ``operators``  - ``DataFrame -> DataFrame`` building blocks: cleaning steps,
  data-quality checks, de-duplication, profiles, reconciliation, ordered
  matching, sketches and graph clustering.
* ``sources`` / ``sinks`` - landing-folder discovery, CSV reads with inferred or
  contract types, quarantine of malformed records, dated Parquet batches.
* ``retail``     - the ready-made contracts, lookups and recipes for the six
  retail landing tables.
* ``plans``      - whole jobs: curation recipes, the validate-gate-publish
  batch job, and the reporting queries over curated data.
* ``streaming``  - Structured Streaming versions of curation, de-duplication,
  sales windows and running validation counts.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
