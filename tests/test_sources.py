"""Text readers and writers: round trips and binding columns by name."""

from __future__ import annotations

import datetime as dt
import os

from demandcast.operators import metrics
from demandcast.plans import retail


def test_round_scores(spark):
    df = spark.createDataFrame([(1.23456, 2.34567, 12.3456)], "mae double, rmse double, wape double")
    r = metrics.round_scores(df).first()
    assert (r.mae, r.rmse, r.wape) == (1.235, 2.346, 12.35)
