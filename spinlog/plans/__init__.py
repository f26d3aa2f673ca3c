"""Jobs: each takes ``(spark, tables_dir)``, reads the tables it needs and returns a DataFrame.

``tables_dir`` holds one Parquet dataset per table, named ``<table>.parquet``. Reference SQL constants
beside a job state the same result in plain SQL over those tables, registered as views by table name.
"""
