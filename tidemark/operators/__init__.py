"""DataFrame -> DataFrame steps: decoding, dedup, state, layers, checks, assertions, reconciliation.

* :mod:`~tidemark.operators.decode`     - decode and validate envelopes, split good and bad
* :mod:`~tidemark.operators.canonical`  - canonical raw-table rows
* :mod:`~tidemark.operators.dedup`      - last-write-wins, first arrival, redelivery horizon
* :mod:`~tidemark.operators.state`      - current state, tombstones, revivals, key collisions, hot keys
* :mod:`~tidemark.operators.layers`     - bronze projection, silver, gold rollup, payload drift
* :mod:`~tidemark.operators.checks`     - volume, duplicate, freshness and lateness checks
* :mod:`~tidemark.operators.assertions` - unique-key and not-null assertions
* :mod:`~tidemark.operators.reconcile`  - checksums and row differences against a source snapshot
"""
