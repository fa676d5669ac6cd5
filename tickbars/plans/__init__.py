"""Complete jobs: each reads the tables of a folder and returns its result.

Every job is a function ``(spark, data_dir, **parameters) -> DataFrame``.
Jobs that maintain stored tiers work on a fresh
:class:`~tickbars.sources.store.TierStore` below the session's shared
folder, import the tiers they start from, run, and return what the store holds
afterwards.
"""
