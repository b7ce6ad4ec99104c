"""End-to-end jobs. Each public function takes ``(spark, data_dir, ...)`` and returns a DataFrame.

``data_dir`` holds one Parquet table per name. Jobs that write output take ``out_dir``; when
it is omitted they write to a new folder below the session's shared folder
(:func:`kestrel.session.new_job_folder`).
"""
