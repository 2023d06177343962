"""rentscope: Spark jobs that turn raw property listings and apartment surveys
into a clean, auditable monthly survey history.

Layout:

* ``functions`` - column expressions (text cleaning, id repair, periods, parsers).
* ``operators`` - DataFrame-to-DataFrame steps (cleaning, linkage, eligibility,
  ranges, roll-ups, quality checks, history maintenance, apartments, reports).
* ``sources``   - table readers and writers (feed ingest, history load,
  snapshot store, exports by metro).
* ``plans``     - named queries: each reads the tables under a folder and
  composes operators, ``fn(spark, root, **params) -> DataFrame``.
* ``streaming`` - Structured Streaming variants of the feed jobs.
"""

from rentscope.settings import Period

__all__ = ["Period"]
