"""A load that runs past its time limit is cancelled, and later jobs run normally."""

import time

import pytest
from pyspark.sql import functions as F

from paddock.plans.loads import time_limit


def test_time_limit_cancels_a_long_job(spark):
    slow = spark.range(0, 10**12, 1, 8).select(F.sum(F.sqrt("id")))
    start = time.time()
    with pytest.raises(Exception):
        with time_limit(spark, 2):
            slow.collect()
    assert time.time() - start < 60
    assert spark.range(10).count() == 10
