"""campusflow: parameterised batch and streaming analyses on Apache Spark.

The package reads flat tables from files, catalog tables and databases,
filters, classifies, aggregates and ranks them with Spark's built-in
expressions, and publishes results to files, catalog tables and databases.

Layout:

* ``sources``   -- declared schemas, file / object-store / catalog / JDBC I/O.
* ``functions`` -- column expressions (date parsing, delay bands, labels).
* ``operators`` -- reusable DataFrame operators (top-k, sketches, graph
  iterations, model fitting).
* ``plans``     -- the analyses, one module per dataset; each public job takes
  ``(spark, data_dir)`` and returns a DataFrame.
* ``streaming`` -- Structured Streaming versions of the running tallies.
"""

__all__ = ["session"]
