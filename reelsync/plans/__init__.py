"""End-to-end jobs. Each job function takes ``(spark, data_dir)``, reads the tables it
needs from ``data_dir`` and returns its result as a DataFrame.

SQL constants beside a job state the same result in portable SQL, as an
independent check of the DataFrame plan.
"""
