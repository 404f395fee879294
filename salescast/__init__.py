"""Retail sales analytics and forecasting on Spark.

Packages:

* ``sources``: reading and storing tables (typed reads, CSV, JDBC slices, validated loads,
  audited appends, write-once versioned tables, landing-file manifests);
* ``functions``: column expressions (calendar parts, error metrics, feature transforms);
* ``operators``: DataFrame-to-DataFrame steps (marts, daily series, features, splits, quality
  checks, evaluation, request features);
* ``models``: county encoding, boosted trees, per-county seasonal models, model artifacts;
* ``plans``: whole queries and jobs taking ``(spark, folder)``;
* ``streaming``: Structured Streaming jobs over arriving files.
"""
