import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pixelweir.operators.ordering import (
    with_running_maxima,
    with_running_totals,
    with_quantile_blocks,
)


def test_running_aggregates_carry_across_blocks(spark):
    rng = random.Random(1)
    timestamps = sorted(rng.sample(range(-500, 500), 600)) + [10**12, 10**15]
    rows = [
        (rng.choice("aaab"), timestamp, rng.randrange(-9, 999))
        for timestamp in timestamps
    ]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, moment bigint, value int"
    )
    blocks_df = with_quantile_blocks(df, "moment", like=df)
    assert (
        blocks_df.groupBy("block").count().agg(F.max("count")).first()[0]
        < len(rows) / 10
    )

    totals = (
        with_running_totals(blocks_df, ["key"], ["moment"], result="value")
        .orderBy("moment")
        .collect()
    )
    maxima = (
        with_running_maxima(blocks_df, ["key"], ["moment"], result="value")
        .orderBy("moment")
        .collect()
    )
    for key in "ab":
        values = [value for row_key, _, value in rows if row_key == key]
        assert [row.result for row in totals if row.key == key] == list(
            accumulate(values)
        )
        assert [row.result for row in maxima if row.key == key] == list(
            accumulate(values, max)
        )
