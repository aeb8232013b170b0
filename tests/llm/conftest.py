"""Reduce shuffle partitions to speed up the many small jobs that the corpus operators run."""

import pytest


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
