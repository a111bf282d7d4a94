"""Keep nested, search-ready catalog documents current from keyed change logs.

The library turns three keyed logs (product variants, packages and stock
quantities) and the change events of a normalized catalog database into one
nested document per product variant, and keeps those documents current as
records arrive.  Every step is a DataFrame-to-DataFrame function, so batch
jobs, incremental refreshes and the streaming job share one definition.

Modules:

* ``changeviews.schemas`` -- the typed shapes of records and documents.
* ``changeviews.functions`` -- column expressions: JSON decoding and
  encoding, epoch conversions.
* ``changeviews.operators`` -- generic operators: latest value per key,
  nesting children under parents, table differences, audits, table upkeep.
* ``changeviews.sources`` -- readers for keyed logs, bulk text loads,
  change events and the index error log.
* ``changeviews.plans`` -- the catalog pipelines built from the operators.
* ``changeviews.streaming`` -- the incremental, restartable document job.
* ``changeviews.jobs`` -- one ready-to-run job per output table, each taking
  a ``SparkSession`` and the folder holding the input tables.
"""
