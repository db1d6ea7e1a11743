import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ordertide.plans import event_jobs, store_jobs


def _plan(df) -> str:
    import io
    from contextlib import redirect_stdout

    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_upsert_keeps_unchanged_rows(spark, sf001):
    merged = store_jobs.upsert_order_store(spark, sf001)
    store = spark.read.parquet(os.path.join(sf001, "order_store.parquet"))
    untouched = merged.filter(~F.col("changed")).join(store, ["order_id", "customer_id", "status"], "left_anti")
    assert untouched.count() == 0
    assert merged.count() == merged.select("order_id").distinct().count()


def test_keyed_topic_laws(spark, sf001, scratch):
    out = event_jobs.write_keyed_topic(spark, sf001, path=os.path.join(scratch, "topic"))
    assert out.filter((F.col("out_partition") < 0) | (F.col("out_partition") >= 3)).count() == 0
    per_key = out.filter(F.col("key").isNotNull()).groupBy("key").agg(F.countDistinct("out_partition").alias("n"))
    assert per_key.filter("n > 1").count() == 0
    n = spark.read.parquet(os.path.join(sf001, "order_events.parquet")).dropDuplicates(["partition", "offset"]).count()
    assert out.count() == n
    # within a key, rows are stored in source-offset order
    for part in glob.glob(os.path.join(scratch, "topic", "partition=*")):
        rows = []
        for f in sorted(glob.glob(os.path.join(part, "*.parquet"))):
            rows += pq.read_table(f, columns=["key", "src_offset"]).to_pylist()
        last = {}
        for r in rows:
            assert r["src_offset"] >= last.get(r["key"], -1)
            last[r["key"]] = r["src_offset"]
