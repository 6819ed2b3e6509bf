"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer `doc_id` and a `text` column. Operators that return documents pass through all other
columns regardless of name, overwriting only those that collide with an output column.

Multi-step operators execute eagerly and materialize their results under `spark.checkpoint.dir`.
"""
