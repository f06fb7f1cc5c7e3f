"""Preparation of language-model training text: scoring, filtering,
de-duplication, personal data, mixing and packing.

Every module holds one operator with a general interface and, below it, a
job ``(spark, data_dir) -> DataFrame`` that applies the operator to the whole
stored table. Documents are rows with ``doc_id``, ``text``, ``lang`` and
``source``; other columns pass through untouched.
"""
