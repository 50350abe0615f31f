"""Jobs: each takes a Spark session and the folder of the detail tables
(``<data_dir>/<table>.parquet``) and returns its result as a DataFrame.
Jobs that store marts, reports or logs write into a fresh run folder under
the shared folder named by ``spark.checkpoint.dir``."""
