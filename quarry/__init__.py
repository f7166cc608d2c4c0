"""quarry: text-collection and Q&A analytics as Spark DataFrame jobs.

Modules:

* ``quarry.functions``  -- column expressions (tokenising, normalising,
  mention tests, strict integer parsing, distances, seeded hash order).
* ``quarry.sources``    -- table readers, dump parsers with quarantine,
  text sinks and the shared output folder.
* ``quarry.operators``  -- DataFrame -> DataFrame operators: term ranking and
  inverted indexes, word counting, Q&A threads, clustering and statistics.
* ``quarry.plans``      -- whole jobs that read a folder of tables and return
  a result DataFrame.
* ``quarry.streaming``  -- Structured Streaming sources, running counts and
  sinks.
* ``quarry.cli``        -- ``spark-submit`` / ``python -m quarry`` entry point
  for the whole jobs.

Nothing here creates a SparkSession at import time; see
``quarry.session.build_session`` for a session tuned for these jobs.
"""

__all__ = ["cli", "functions", "sources", "operators", "plans", "streaming", "session"]
