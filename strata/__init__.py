"""strata: layered (bronze, silver, gold) trip pipelines and fare models on Apache Spark.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so Catalyst can push filters and prune columns and the work
stays in whole-stage code generation.  Jobs in :mod:`strata.plans` compose the
operators over stored tables.
"""

__version__ = "0.1.0"
