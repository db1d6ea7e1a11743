"""Copies drop in any order, state stays small, and merged parts hold each batch once."""

import random

from pyspark.sql import functions as F

from ordertide.streaming import seen, tiers

POSITION = ("partition", "offset")
SCHEMA = "partition int, offset long, text string"


def test_folders_cover_every_batch_once():
    for batches in range(700):
        covered, names = [], list(tiers.folders("r", batches))
        for name in names:
            tier, first = (int(x.split("=")[1]) for x in name.split("/")[1:])
            covered += range(first, first + tiers.FAN_IN**tier)
        assert covered == list(range(batches))
        assert len(names) <= 7 * 4


def test_parts_merge_and_count_once_when_run_again(spark, scratch):
    merge = lambda parts: parts.groupBy("k").agg(F.sum("n").alias("n"))
    for batch in [*range(9), 7, 8, 8]:
        tiers.add_part(spark.createDataFrame([("a", 10**batch)], "k string, n long"), scratch, batch, merge)
    parts = tiers.read_parts(spark, scratch)
    assert sorted(x.n for x in parts.collect()) == [11111111, 10**8]


def test_each_message_passes_once_in_any_order(spark, scratch):
    # made-up messages: numbers around the edges of blocks, gaps, copies, and missing positions
    rng = random.Random(5)
    places = [(p, n) for p in (0, 1, None) for n in (0, 1, 2, 7, 8, 9, 32767, 32768, 32769, 65536, 65537, 10**12, None)]
    passed = []
    handle = seen.each_once(lambda new, batch_id: passed.append([tuple(x)[:2] for x in new.collect()]), scratch, POSITION)
    known = set()
    for batch in range(10):
        landed = [rng.choice(places) for _ in range(12)]
        handle(spark.createDataFrame([(*x, "text") for x in landed], SCHEMA), batch)
        assert sorted(map(str, passed[-1])) == sorted(map(str, set(landed) - known))
        if batch in (4, 7):  # a batch that runs again passes on the same messages
            handle(spark.createDataFrame([(*x, "text") for x in landed], SCHEMA), batch)
            assert sorted(map(str, passed[-1])) == sorted(map(str, passed[-2]))
        known |= set(landed)


def test_numbers_without_gaps_leave_no_bitmap(spark):
    numbers = spark.range(1, 4 * seen.BLOCK + 1).select(F.lit(0).alias("partition"), F.col("id").alias("offset"))
    halves = [seen.positions(numbers.filter(F.col("offset") % 2 == x), POSITION) for x in (0, 1)]
    assert all(x.bits is not None for x in halves[0].collect())
    merged = seen.merge_positions(halves[0].union(halves[1])).collect()
    assert len(merged) == 4 and all(x.bits is None for x in merged)
    again = seen.merge_positions(seen.merge_positions(halves[0].union(halves[1])).union(halves[0]))
    assert all(x.bits is None for x in again.collect())
    assert seen.without_seen(numbers, again, POSITION).isEmpty()
