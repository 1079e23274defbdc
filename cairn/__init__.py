"""cairn: flight, text, link-graph, clustering and network-telemetry analytics on Spark.

Every job is a DataFrame plan (Spark SQL / Catalyst) or a Structured Streaming query.
Sub-packages:

* ``functions`` - column expressions shared by the jobs (blank codes, on-time policies,
  lenient number parsing, tokenisers, vector clocks, bit positions).
* ``operators`` - generic relational building blocks (top-k, per-group top-k, arg-min,
  endpoint counts, iterative graph loops, bit-set filters).
* ``sources`` - readers and writers: positional records, adjacency lines, feature lines,
  zipped CSV archives, key/value text, keyed tables and wide-column cells.
* ``plans`` - the batch jobs, one function per question, plus their entry points.
* ``streaming`` - the running versions of the flight and word questions and the
  bandwidth monitor.
"""

__version__ = "0.1.0"
