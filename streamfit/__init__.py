"""streamfit: incremental classification of timestamped, geolocated incident records on Spark.

The package decodes JSON micro-batches and tables of incident reports, derives categorical,
spatial and calendar features, updates naive Bayes, linear SVM, neural-network and k-means
models batch by batch, tracks their hold-out quality and scores large tables with saved
models. Rows stay on the executors; only model parameters and metrics reach the driver.

Subpackages:

- ``sources``: declared table schemas, line streams, accuracy-log parsing.
- ``functions``: column expressions (vocabulary codes, date parts, scaling, hash split).
- ``operators``: envelope decoding, featurization, learners, metrics, seed rows.
- ``sinks``: partitioned metrics tables, versioned model state, tab-separated outputs.
- ``streaming``: the Structured Streaming training job and its run directories.
- ``plans``: ready-made jobs over the incident tables, each ``(spark, data_dir) -> DataFrame``.
"""

__version__ = "0.1.0"
