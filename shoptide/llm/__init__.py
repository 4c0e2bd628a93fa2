"""Operators that prepare training text: filtering, de-duplication, packing.

Every operator takes DataFrames and returns DataFrames; ``queries`` holds the
thin jobs ``(spark, folder) -> DataFrame`` over the ``documents``,
``embeddings``, ``labels`` and ``conversations`` tables.
"""
