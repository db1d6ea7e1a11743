"""Retries hold a bounded number of failed rows and give each row its own number of tries."""

import pandas as pd

from ordertide.operators.reliability import process_with_retry


def test_failed_rows_are_retried_before_they_pile_up(spark):
    def fails_by_number(batch, attempt):
        # made-up handler: a row fails as often as its number modulo 5 says, and tells how many rows came with it
        return pd.Series([f"{len(batch)} rows" if attempt <= n % 5 else None for n in batch["id"]], index=batch.index, dtype=object)

    limit = 700
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "250")
    try:
        rows = process_with_retry(spark.range(0, 10_000, 1, 2), fails_by_number, 3, 0.0, held_rows=limit).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(x.id for x in rows) == list(range(10_000))
    assert all(x.attempts == min(x.id % 5 + 1, 3) and (x.error is None) == (x.id % 5 < 3) for x in rows)
    assert max(int(x.error.split()[0]) for x in rows if x.error) <= limit + 250


def test_one_try_only_keeps_the_first_error(spark):
    fails = lambda batch, attempt: pd.Series([f"try {attempt}"] * len(batch), index=batch.index, dtype=object)
    rows = process_with_retry(spark.range(3), fails, 1, 0.0).collect()
    assert [(x.attempts, x.error) for x in rows] == [(1, "try 1")] * 3


def test_waits_do_not_add_up_over_many_small_parts(spark):
    rows = process_with_retry(spark.range(0, 1000, 1, 200), lambda batch, attempt: pd.Series(["no"] * len(batch), index=batch.index, dtype=object), 3, 0.0)
    assert rows.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert sorted(row.id for row in rows.collect()) == list(range(1000))
