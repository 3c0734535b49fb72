"""The food shop's models, loads, checks and reports, built on the general-purpose packages.

A job is a function of `(spark, source_dir)` that returns a DataFrame; `martwright.jobs` lists them.
Functions that take a `Run` execute a single run against a persistent warehouse.
"""
