"""ridewash: audit, clean and analyse bike-share trip records with Spark.

The package is a set of lazy ``DataFrame -> DataFrame`` operators plus job
functions that read trip tables from a folder and return a result
DataFrame.  Everything runs as Spark DataFrame plans; nothing is collected
to the driver except small, size-checked rule tables.

Layout:

* ``ridewash.schema``      - declared schemas and the read-time schema check
* ``ridewash.rules``       - ordered station-name rules
* ``ridewash.sources``     - table readers, atomic writers, incremental loaders
* ``ridewash.functions``   - Column expression builders (names, calendar, geo)
* ``ridewash.operators``   - DataFrame operators (audits, filters, rankings, ...)
* ``ridewash.plans``       - job functions ``(spark, table_dir) -> DataFrame``
* ``ridewash.streaming``   - Structured Streaming jobs over delivered files
"""

__version__ = "0.1.0"
