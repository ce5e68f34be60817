"""richlens: Spark jobs that summarise a rich list of people and their wealth.

The package is organised by role:

* ``sources``   -- reading the list tables, raw CSV lines and saved text reports;
                   writing text reports and tables.
* ``functions`` -- column expressions: word splitting, CSV field splitting,
                   number parsing, age bands, time buckets.
* ``operators`` -- reusable DataFrame -> DataFrame building blocks: cleaning,
                   keyed aggregates, shares and indexes, ranking, deduplication,
                   sketches, similarity search and graph components.
* ``plans``     -- the analyses themselves, each a function of
                   ``(spark, tables_dir)`` that returns a DataFrame.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
