"""Named jobs: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` is a catalog folder holding ``people``, ``contact_edges``,
``case_registry``, ``case_messages`` and ``case_posts`` as Parquet.
"""
