"""wayline: vehicle telemetry and dispatch-text analytics on Apache Spark.

The library is a set of DataFrame-to-DataFrame functions built from Spark's
built-in expressions. Sources (:mod:`wayline.sources`) read landed tables
and text files, :mod:`wayline.functions` holds column expressions,
:mod:`wayline.operators` reusable table operators, :mod:`wayline.plans`
the queries and jobs, and :mod:`wayline.streaming` their incremental forms.
"""
