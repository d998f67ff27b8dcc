"""Jobs: operators wired to the tables of a data directory.

A data directory holds one Parquet table per name (``plc_messages.parquet``,
``regime_centers.parquet`` and so on).  Each job function takes the session,
the directory and its own parameters, and returns a DataFrame.
"""
