"""questline: Spark jobs for game marketing attribution and player analytics.

The package turns raw exports (mobile install and in-app event reports, the web
event feed, partner and cohort reports) and operational tables (logins and
top-ups) into staged event tables, per-game user registries and the marts a
marketing team reads: logins, transactions, VIP tiers, users, devices, installs,
cohorts and partner performance.

Layout:

* ``functions``  column expressions: payload fields, carrier and geography
  clean-up, attribution labels, platform inference, VIP tiers.
* ``operators``  reusable DataFrame operators: first-touch selection, skew-safe
  distinct counts, size-checked lookups, keyed upserts, registry merges and
  connected components.
* ``sources``    readers and writers: CSV reports, landing partitions, feed
  copies, operational ingestion, warehouse tables.
* ``plans``      the jobs themselves, one function per table or report.
* ``streaming``  Structured Streaming versions of the feed and login jobs.
"""

__all__ = ["config", "session"]
