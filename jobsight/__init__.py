"""jobsight: job-posting analytics on Spark.

Turns stored job-board pages and raw posting records into typed, partitioned
tables, normalises salaries, places and relative dates, tags descriptions with
the technologies they mention, and publishes pay and demand reports.

Layout:
  sources/    readers and writers for pages, raw records, link lists, CSV and catalog tables
  functions/  column expressions (salary text, ids, times, text, tagging, html helpers)
  operators/  DataFrame -> DataFrame steps (cleaning, current postings, reports, graphs, ...)
  plans/      end-to-end jobs, one function per published query, taking (spark, base_dir)
  streaming/  Structured Streaming versions of the ingest, clean and current-table jobs
  models/     Spark ML pipelines: salary bands, job categories, role families
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Python steps (page parsing, NFC) travel to workers inside their closures, so
    executors need no installed copy of this package."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
