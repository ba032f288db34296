"""farthing: incremental, contract-checked fact tables on Spark.

The package is a set of DataFrame-to-DataFrame operators (``operators``,
``functions``, ``sources``) and the mobile-wallet payments pipeline composed
from them (``plans``): price every transaction with cost and revenue rules,
resolve its dimension keys, group it to the fact grain, check the result
against its contract and publish it as a Parquet snapshot table, either in
full, incrementally by a load-time watermark, or continuously from a stream
(``streaming``).
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
