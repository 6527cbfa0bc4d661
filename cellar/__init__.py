"""cellar: wine-grade classification and laboratory data jobs on Spark.

The package reads the laboratory tables (samples, delivered CSV lines,
wineries, the correction feed and the scoring log), cleans and profiles
them, trains and tunes a standardised random-forest grade classifier with
MLlib, scores samples in batch and as a stream, and reports classification
quality per model version.

Layout:

* ``sources``   -- table, delimited-text and model readers and writers
* ``functions`` -- column expressions (labels, text, time, probability vectors)
* ``operators`` -- DataFrame-to-DataFrame building blocks
* ``ml``        -- feature pipeline, forest fitting, tuning and scoring
* ``plans``     -- the named jobs; each takes ``(spark, tables_dir)``
* ``streaming`` -- Structured Streaming forms of the ingest, scoring and
  correction jobs
"""

import sys

from pyspark import cloudpickle

from cellar.schema import MEASUREMENTS, QUALITY

# Python functions that run in tasks (pandas UDFs, grouped-map functions) are
# shipped by value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["MEASUREMENTS", "QUALITY"]
