"""Running code under other conditions than the test session's."""

from contextlib import contextmanager
from unittest.mock import patch

from martwright.operators import joins


@contextmanager
def setting(spark, name, value):
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def plans_for_large_tables(spark):
    """Makes small tables take the paths of large ones: no broadcasts, many tasks and salting."""
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        patch.multiple(joins, SAMPLED_SHARE=1.0, HOT_KEY_ROWS=10),
    ):
        yield
