"""Payment-fraud analytics on Spark.

The package cleans transaction histories and raw wire lines, derives model
features, splits and rebalances labelled data, trains and tunes logistic
fraud models with Spark ML, compares challengers with champions by
bootstrapped ROC AUC and a Student t-test, and scores transactions in batch
or with Structured Streaming.

Layout:

* ``sources``    -- table readers, wire-line parsing, request validation, publishing
* ``functions``  -- column expressions shared by batch and streaming code
* ``operators``  -- DataFrame -> DataFrame building blocks
* ``plans``      -- named jobs over a folder of input tables
* ``streaming``  -- Structured Streaming jobs
"""

__all__ = ["schema", "session"]
