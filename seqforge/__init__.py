"""seqforge: sequential-recommendation data preparation, ranking and evaluation on Spark.

The library turns a table of user-item interactions into time-ordered histories, cuts
them into train, validation and test windows, builds masked-item (cloze) and next-item
samples, encodes them with item vocabularies, reads and writes the resulting datasets,
scores catalogs, and reports Recall@k, MAP@k and cross-entropy.  Every step is a Spark
DataFrame job; Python runs inside tasks only where a record codec or a numeric model
kernel needs it.
"""

__version__ = "0.1.0"
