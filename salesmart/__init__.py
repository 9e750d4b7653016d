"""salesmart: a retail-sales warehouse and analytics library on Spark.

Landed sales CSV batches are cleaned, judged and loaded idempotently into a
normalized store, moved incrementally into a star schema, audited run by
run, and analysed with DataFrame aggregates and MLlib models.
"""

__version__ = "0.1.0"
