"""caseledger: a change-tracked ledger of public court records, built on Spark.

Every operator takes and returns Spark DataFrames. The package is organised as

* ``functions``  - column expressions (dates, case numbers, text, hashes)
* ``sources``    - readers for the stored tables, feeds, staging CSV and key lists
* ``sinks``      - CSV / JSON-lines / key-list writers
* ``operators``  - relational building blocks (dedup, upsert, reconcile, ...)
* ``plans``      - whole jobs composed from operators (nightly ingest, revisit, ...)
* ``streaming``  - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
