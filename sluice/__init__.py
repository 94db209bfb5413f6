"""sluice: load landing-store files into tables and report on them with Spark.

The package is a set of plain functions over DataFrames and Columns:

* ``sluice.sources``   -- file listings, CSV text parsing and loading rules
* ``sluice.operators`` -- table writes and relational building blocks
* ``sluice.functions`` -- Column expressions (calendar, draws, parity lists)
* ``sluice.plans``     -- the jobs and reports built from those pieces
* ``sluice.streaming`` -- incremental, checkpointed versions of the jobs
"""

__version__ = "0.1.0"
