"""Text corpus preparation for language model training.

Cleaning: ``quality``, ``url_filter``, ``near_duplicates``, ``pii`` and ``toxicity``.
Statistics and search: ``token_counts`` and ``vector_search``.
Training set assembly: ``mixing``, ``packing`` and ``sharding``.

``queries`` runs each of them on a directory of Parquet tables, and ``kernels`` contains the code
that runs on executors. Nothing else in the library depends on this package.
"""
