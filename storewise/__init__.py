"""storewise: multi-tenant online-store analytics on Apache Spark.

Raw store exports (orders, items, customers, products, reviews, payments, sellers,
geolocation, category lookups) land as an append log of nightly loads, one row per
record version, every business column as text.  storewise reduces them to their
current state, types them, builds a key-checked star schema and publishes marts for
all tenants in one Spark plan per model, with ``tenant_id`` as an ordinary column
that every join, group and window keys on.

Sub-packages:

* ``functions``  column expressions: exact decimal ratios, guarded and strict casts,
  whole-period time spans, text folding, great-circle distance.
* ``sources``    raw table readers, CSV export ingestion, header normalisation,
  file lineage, tenant scans and multi-tenant stacking.
* ``operators``  reusable relational building blocks: current-state reduction,
  key checks, distributed ranking, sampling, sketches, graph iterations.
* ``plans``      the models themselves: staging, star schema, marts and analyses.
* ``warehouse``  publishing tables and views per tenant, batch merges, refreshes.
* ``streaming``  Structured Streaming jobs over the export logs.
* ``models``     Spark ML jobs trained on the star schema.
* ``llm``        text operators for language-model training data.
* ``jobs``       one function per published query: ``(spark, raw_dir) -> DataFrame``.
"""

__version__ = "0.1.0"
