"""Air-quality datasets, per-station models and anomaly reports on PySpark.

``functions``   column expressions: numeric parsing, timezone-naive timestamp arithmetic, map projection
``sources``     input tables, downloaded files and output stores
``operators``   DataFrame transformations: cleaning, spatial joins, feature engineering, monitoring
``models``      random forest training, persistence and inference
``plans``       resumable batch jobs composed of operators
``streaming``   Structured Streaming versions of the batch jobs
``queries``     one ``(spark, data_dir)`` function per result
"""

__version__ = "0.1.0"
