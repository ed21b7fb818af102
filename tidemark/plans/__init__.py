"""End-to-end jobs and the named reports built from them.

* :mod:`tidemark.plans.ingest`     - batch backfill of export lines
* :mod:`tidemark.plans.layers`     - bronze / silver / gold refresh with assertions
* :mod:`tidemark.plans.validation` - post-load validation report and alerts
* :mod:`tidemark.plans.reports`    - read-only reports over a folder of tables
* :mod:`tidemark.plans.loads`      - reports that run a load into a fresh folder
"""
