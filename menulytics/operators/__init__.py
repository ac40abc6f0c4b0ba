"""Operators: functions from Spark DataFrames to Spark DataFrames.

Every statistic is computed per site (``site_id``), so one job covers a
whole chain.  Per-site statistics are a ``groupBy`` joined back to the rows
they describe; rankings are windows partitioned by site over item-grain
tables, never over the order-line fact table."""
