"""iterspark: iterative and linear-algebra analytics on Spark DataFrames.

The library turns raw line-oriented inputs (link lists, tagged coordinate
files, point files, free text) into clean tables and runs four families of
batch work on them with Spark's built-in joins, aggregates and windows:

* sparse integer matrix multiplication over coordinate triples,
* PageRank with dead-end mass put back every round,
* k-means with Manhattan or Euclidean distance and a cost curve per round,
* word count and its variants.

Layout:

* ``functions``  -- column expressions (parsing, distances, tokens).
* ``sources``    -- readers that parse and quarantine raw lines.
* ``operators``  -- DataFrame-to-DataFrame algorithms.
* ``plans``      -- named queries over a folder of tables, SQL oracles, and
  whole jobs with their sinks and restart logic.
* ``streaming``  -- Structured Streaming and incremental-load jobs.
"""

__version__ = "0.1.0"
