"""namesieve: quality profiling of person-name columns on Spark.

Subpackages:

- ``functions``: native column builders (character classes, single-name
  features, name-part features, the anomaly score and its bands).
- ``operators``: DataFrame -> DataFrame reports built from those columns.
- ``sources``: declared schemas, strict reads, exports and keyed writes.
- ``plans``: end-to-end jobs, and every report as a function of a table folder.
- ``streaming``: Structured Streaming jobs over arriving name entries.
"""
