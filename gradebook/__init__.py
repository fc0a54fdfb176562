"""gradebook: academic-records analytics on Apache Spark.

Reports, validated bulk grade entry, corrections with history and audit
trails, role-scoped grade views, data lifecycle jobs and maintained
summaries, written as DataFrame plans over Parquet tables.
"""

__version__ = "0.1.0"
