"""rowlabel: assemble tables from declarative specs and label their rows on Spark.

The package is a set of functions from DataFrames (and small frozen specs) to
DataFrames. The caller owns the SparkSession. Only metadata ever reaches the
Spark driver: rule and condition definitions, configuration rows, category
lists and model metrics. All row-level work stays in Spark plans.

Layout:

* ``sources``   - readers, writers and the (category, key, value) config table.
* ``functions`` - reusable Column builders (bands, bounds, hashes, text checks).
* ``operators`` - frame-to-frame operators: projections, filters, joins,
  version reduction, rollups, rule labelling, data-quality checks, sketches.
* ``plans``     - runnable jobs over a folder of tables, one per use case.
* ``ml``        - feature encoding, tree models and their metrics on MLlib.
* ``streaming`` - Structured Streaming versions of the order jobs.
"""

__version__ = "0.1.0"
