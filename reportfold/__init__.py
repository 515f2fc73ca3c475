"""reportfold: turn published adverse-event report releases into clean, de-duplicated tables with Spark.

The package is a set of DataFrame-to-DataFrame functions:

* ``sources``   -- landed release archives (one row per text line), listing pages, report tables,
                   and the comma-separated round trip of normalized tables.
* ``functions`` -- column expressions shared by the jobs: the '$' field tokenizer, term lists,
                   header-name cleaning, URL resolution.
* ``operators`` -- report profiles, country standardization, imputation, survivor selection,
                   cross-era tables and data-quality measures.
* ``plans``     -- end-to-end batch jobs that read tables from a folder and write results.
* ``streaming`` -- incremental ingest of archive lines with Structured Streaming.
"""

__all__ = ["layouts"]
