"""Built-in queries and jobs. Each takes a SparkSession and a directory of extracts and returns a DataFrame.

They use the default settings (Broadway product line, weekly periods) and cover all tenants, except where a model is
fitted. Queries that write data use a new temporary workspace, so each runs in isolation. Where a result can be
expressed in SQL, the ``sql`` directory holds an independent reference implementation that the tests compare against.
"""
