"""cinder: rating, text, graph, log and regression analytics as Spark DataFrame jobs.

Sub-packages:

* ``sources``   - typed readers for the raw tables and text dialects, and table/text sinks.
* ``functions`` - column expressions (tokenizing, log parsing, escaping, cosine, ...).
* ``operators`` - DataFrame -> DataFrame building blocks (aggregates, joins, ranking,
  similarity, graph traversal, splits, models).
* ``plans``     - named end-to-end jobs of the form ``job(spark, data_dir) -> DataFrame``.
* ``streaming`` - Structured Streaming versions of the running jobs.
"""

__version__ = "0.1.0"
