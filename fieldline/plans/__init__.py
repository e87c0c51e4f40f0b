"""The jobs: each module composes sources, functions and operators into runnable plans.

Functions named like a report take ``(spark, data_dir)``, read the tables they need from
``data_dir`` and return a lazy DataFrame. Functions ending in ``_job`` take explicit input
and output locations and write their results.
"""
