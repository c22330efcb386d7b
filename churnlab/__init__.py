"""churnlab: churn-model data work as Spark jobs.

Tables and streams in, trained and evaluated classifiers out, without
collecting rows onto one machine.  Sub-packages:

* ``sources``    readers and writers: files, warehouse queries, broker topics
* ``functions``  column expressions (cleaning, time, JSON validation)
* ``operators``  DataFrame-to-DataFrame building blocks (lookups, split,
                 imputation, encoding, forest, metrics, feature tables)
* ``plans``      whole jobs over the subscriber tables, each taking
                 ``(spark, data_dir)`` and returning a DataFrame
* ``streaming``  Structured Streaming jobs over the usage topic
"""

__version__ = "0.1.0"
