"""Operators that prepare text corpora for training language models.

The rest of the library does not depend on this package. Its operators expect fixed column names (``doc_id`` and
``text``, ``page_id``, ``url`` and ``html``), and each documents how it handles edge cases. Intermediate tables are
written under ``spark.checkpoint.dir``, so losing an executor recomputes only part of one step.
"""
