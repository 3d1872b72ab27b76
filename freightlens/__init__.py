"""freightlens: freight-forwarding and finance analytics as Spark DataFrame jobs.

Sub-packages:

* ``sources``   -- declared schemas, table readers and the overwrite sink.
* ``functions`` -- ``Column`` factories for text, dates, JSON documents and keys.
* ``operators`` -- relational building blocks (first-per-key, interval joins,
  skew-safe ranking, sorted string aggregation, ...).
* ``plans``     -- the domain jobs: purchase orders, freight orders, tracking,
  receivables, intercompany, sales, usage, access and report measures.
* ``jobs``      -- one ``(spark, base_dir) -> DataFrame`` entry point per job.
"""

__version__ = "0.1.0"
