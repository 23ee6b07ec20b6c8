"""Predefined pipelines over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A plan connects the input tables to operators and jobs. Plans that modify stored data work on their
own copy in the shared checkpoint directory and return the result read back from it. Where a plan can
be expressed in SQL, a DuckDB query of the same name sits alongside it, and tests compare the results.
"""

from datetime import datetime

from tapehouse.functions.clock import IST

# Default as-of time for plans.
AS_OF = datetime(2025, 3, 7, 14, 0, tzinfo=IST)
