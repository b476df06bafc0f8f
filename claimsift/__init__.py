"""claimsift: hazard-type classification of claim narratives on Apache Spark.

The package sorts free-text warranty claims and complaints into hazard classes
and keeps the surrounding data work on Spark executors:

* ``sources``    typed reads of the claim, label, prediction and run tables,
                 and the table sinks (append, partition overwrite, merge).
* ``functions``  column expressions: white-space tokenizing, softmax and
                 loss, label parsing, rounding, bounded broadcasts and a
                 distributed global rank.
* ``operators``  DataFrame-in, DataFrame-out steps: dataset preparation,
                 the linear text model, metrics, log and feed analytics.
* ``plans``      whole jobs that read a folder of tables and run one task
                 end to end (scoring, re-scoring, training, publishing).
* ``streaming``  Structured Streaming versions of the feed jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
