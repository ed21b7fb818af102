"""tidemark: change-data-capture analytics on Spark.

One set of DataFrame operators, shared by batch backfills and Structured
Streaming, decodes JSON change envelopes, sets bad records aside, resolves
conflicts by last-write-wins and loads day-partitioned event tables
idempotently. On top of those it builds the bronze, silver (current state)
and gold (daily mart) layers and the load checks that watch them.

Subpackages:

* ``functions``  - column expressions (strict JSON, timestamps, text, hashes)
* ``operators``  - DataFrame -> DataFrame steps (decode, dedup, state, checks)
* ``sources``    - readers for message tables, export files and event tables
* ``sinks``      - partitioned, idempotent writers for events, dead letters, alerts
* ``plans``      - end-to-end jobs and the named reports built from them
* ``streaming``  - the Structured Streaming ingest
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
