"""Column expressions shared by all jobs. They use only Spark built-ins, with no Python UDFs."""
