"""runledger: Spark jobs for model-evaluation run logs.

Raw evaluator runs (semi-structured JSON payloads) become date-partitioned evaluation tables by
batch, incremental or streaming loads. On top of those tables sit daily quality reports, the
latest experiment of each family per day, and an audit that explains why dates are missing.

Everything is a function from DataFrames to DataFrames built on Spark's own operators; I/O stays
in ``runledger.sources`` and the multi-step jobs in ``runledger.plans`` and ``runledger.streaming``.
"""

__version__ = "0.1.0"
