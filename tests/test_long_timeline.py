"""One long timeline: the same features as from the panel tables, wherever it is cut."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.operators import indicators
from tidemark.operators.store import CORE_SERIES


@pytest.fixture(scope="module")
def readings(spark):
    """Made-up ticks: bursts and gaps, corrections, unusable rows, a series that is not used."""
    rng, start, rows = random.Random(11), dt.datetime(2024, 1, 1), []
    at = start
    for tick in range(1500):
        at += dt.timedelta(seconds=rng.choice([1, 1, 1, 60, 86400]))
        chance = {"RRPONTSYD": 0.6, "DEXJPUS": 0.7, "DEXUSEU": 0.7}
        for s in (*CORE_SERIES, "OTHER"):
            if tick == 0 and s == "WALCL" or rng.random() < chance.get(s, 0.02):
                value = rng.choice([0.0, None, float("nan")]) if rng.random() < 0.03 else 100.0 + rng.random() * 50
                rows.append((s, at if rng.random() > 0.01 else None, value))
                if rng.random() < 0.05:
                    rows.append((s, at, 200.0 + rng.random()))
    rows = [(i, *r) for i, r in enumerate(rows)]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "reading_id long, series_id string, read_at timestamp, value double")


def frame(df) -> pd.DataFrame:
    return df.toPandas().sort_values("read_at").reset_index(drop=True)


@pytest.fixture(scope="module")
def expected(spark, readings):
    """The panel feature table over the same readings as one panel."""
    usable = readings.filter("read_at is not null and value is not null and not isnan(value)")
    current = usable.groupBy("series_id", F.col("read_at").alias("date")).agg(F.max_by("value", "reading_id").alias("value")).withColumn("panel", F.lit("p"))
    none = spark.createDataFrame([], "panel string, series_id string, multiplier double")
    return frame(indicators.liquidity_features_single_pass(current, none).drop("panel").withColumnRenamed("date", "read_at"))


def test_trailing_statistics_in_parts_are_the_same():
    from tidemark.operators.frame_stats import STATS, trailing

    x = np.random.default_rng(1).integers(0, 9, 500).astype(float)
    x[100] = np.nan
    for stat in STATS:
        for w, at_once in ((1, 10), (7, 3), (90, 60)):
            np.testing.assert_array_equal(trailing(x, w, stat, at_once), trailing(x, w, stat))
