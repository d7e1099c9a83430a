"""matchlens: Spark-native analytics over five-against-five match results and replays.

Modules:

- ``sources``: table readers with explicit schemas, API page parsing, sinks.
- ``functions``: column expressions shared by the jobs.
- ``operators``: reusable DataFrame operators (dedupe, segments, unnesting,
  ranking, lookups, battle detection, life-state transitions, prefix scans,
  graph iterations).
- ``plans``: the analytics and ETL jobs, each a ``DataFrame -> DataFrame``
  function plus a ``run_*`` entry that reads the tables from a folder.
- ``streaming``: incremental ingestion and continuously maintained results.
"""

__version__ = "0.1.0"
