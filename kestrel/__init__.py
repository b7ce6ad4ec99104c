"""kestrel: film-rating recommendation, page classification and word counting on Spark.

The package is a set of DataFrame-to-DataFrame functions grouped by role:

- ``kestrel.sources``: reading the rating log, raw rating lines, the film catalogue, page
  records and text lines, and writing word counts, rating sets and fitted models.
- ``kestrel.functions``: column expressions (tokenising, field checks, split hashing).
- ``kestrel.operators``: splits, log-order numbering, metrics, factor scoring, top-k,
  feature preparation, model fitting and tuning loops.
- ``kestrel.plans``: the end-to-end jobs, each a function of ``(spark, data_dir)``.
- ``kestrel.streaming``: the same work over tables read as streams, restartable from a
  checkpoint.
"""

__version__ = "0.1.0"
