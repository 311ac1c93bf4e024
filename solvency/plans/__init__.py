"""End-to-end jobs.  Each public job is a function ``(spark, data_dir) -> DataFrame``.

``data_dir`` is the folder holding the panel tables as ``<name>.parquet``.
Jobs that produce a table other jobs build on (the typed panel, the cleaned
panel, the ratio panel, the model frame) write it under the checkpoint folder
and reuse it within the application.
"""
