"""strata: a layered trip-record warehouse on Spark.

Raw monthly trip files land in a raw layer (Bronze) with lineage, are cleaned
into a validated, deduplicated and enriched layer (Silver), and are summarised
into reporting tables (Gold), with data-quality gates between the layers.

Subpackages:

* ``functions`` - column expressions: exact rounding, labels, bands, derived columns.
* ``operators`` - DataFrame-to-DataFrame transforms: standardising, cleaning,
  reporting aggregates, windows, profiling and quality checks.
* ``sources`` - monthly source files and the layered table store.
* ``plans`` - the layer jobs and runnable queries built from the operators.
* ``streaming`` - Structured Streaming jobs that keep the layers current as files arrive.
"""

__version__ = "0.1.0"
