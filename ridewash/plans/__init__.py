"""Job functions.

Each public job takes ``(spark, table_dir)``, where ``table_dir`` is a folder
holding the trip tables as ``<table>.parquet``, and returns a DataFrame.
Modules that can state their result in plain SQL carry it as a constant
next to the job, so tests can compare the two.
"""
