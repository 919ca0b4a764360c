"""Every job and report, exposed as a function of a Spark session and a folder of Parquet tables.

The input folder is never modified. Jobs that write are sandboxed: they run in full against a new state
folder in the cluster's shared scratch space, and return the data written there.

Where a result can be expressed in SQL, ``sql/<name>.sql`` provides a DuckDB equivalent that uses different
algorithms from the Spark implementation.
"""
