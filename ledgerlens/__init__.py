"""ledgerlens: audit and enrich registers of public investment projects on Spark.

Subpackages:

* ``functions``: column expressions (text, dates, numbers, postcodes, replies, geo).
* ``sources``: the register's tables, the paged listing service and its landed
  pages, and geocoding cache files.
* ``operators``: DataFrame-to-DataFrame building blocks (duplicates, geocoding,
  cleaning, relational tables, quality, profiles, ordering, graphs, similarity,
  spatial clusters, embeddings, history).
* ``plans``: the jobs, each a function of (spark, folder of tables).
* ``streaming``: incremental versions of the jobs on Structured Streaming.
"""
