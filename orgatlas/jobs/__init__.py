"""Job entry points. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write also take `output`, the root path of their store. Rerunning with the same `output`
overwrites the previous results; if it is omitted, a new store is created in the shared folder.
The `.sql` files next to the jobs are DuckDB reference queries that the tests compare against.
"""
