"""Whole jobs: read tables, chain operators, write results.

Functions named like a report take ``(spark, tables_dir)`` and return a
DataFrame over the raw tables in ``tables_dir``.  Functions named ``*_job`` take
a :class:`~ledgerline.sources.store.TableStore` and explicit run parameters
(run time, user, transport), write their tables and return their result.
"""
