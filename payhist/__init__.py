"""payhist: transaction histories and fraud modelling on Apache Spark.

The library prepares card-payment tables for fraud modelling and evaluates
models on them, as DataFrame and MLlib jobs:

* ``sources``   - reading the raw tables (NaN read as NULL), the prepared
  split table and checkpoints; writing splits, samples and results.
* ``functions`` - column expressions shared by the jobs (stable hashing,
  key rendering, softmax, log-sum-exp).
* ``operators`` - DataFrame-to-DataFrame building blocks: preparation,
  features, client sequences, metrics and a distributed grouped prefix sum.
* ``network``   - the client network (profile MLP, attention encoder, fusion,
  heads) as NumPy kernels that run inside Arrow batches on executors.
* ``plans``     - whole jobs that read tables from a folder and return
  DataFrames; each is a function of ``(spark, data_dir)``.
"""

__all__ = ["columns", "session"]
