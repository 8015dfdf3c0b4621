"""Trip models, reports and jobs composed from the generic operators.

Every public job takes ``(spark, sf_dir, ...)``: ``sf_dir`` is the folder
holding the input tables as ``<name>.parquet``.  Jobs that write tables put
them in a fresh folder below the session's checkpoint folder.
"""
