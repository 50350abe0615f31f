"""DataFrame -> DataFrame operators: the data work of every job."""
