"""paysift: payment-gateway analytics on Spark.

Every job is a plain function over DataFrames. Row rules are native column
expressions (``paysift.functions``), table-to-table steps are DataFrame
transforms (``paysift.operators``), reading and writing lives in
``paysift.sources``, streams in ``paysift.streaming``, synthetic data in
``paysift.generate``, and ``paysift.plans`` wires them into named jobs that
take a session and a folder of input tables.
"""

__all__ = ["functions", "operators", "sources", "streaming", "generate", "plans"]
