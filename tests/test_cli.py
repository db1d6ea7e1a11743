import os

from pyspark.sql import functions as F

from ordertide import cli


def test_consumer_group_resumes_without_repeats(spark, sf001, scratch):
    root = os.path.join(scratch, "log")
    cli.main(["consumer", "--tables", sf001, "--root", root, "--group", "g-a"])
    cli.main(["consumer", "--tables", sf001, "--root", root, "--group", "g-a"])  # resumes: nothing new
    out = spark.read.parquet(os.path.join(root, "groups", "g-a", "out"))
    n = spark.read.parquet(os.path.join(sf001, "order_events.parquet")).select("partition", "offset").distinct().count()
    assert out.count() == n == out.select("partition", "offset").distinct().count()


def test_job_command_stores_a_result(spark, sf001, scratch):
    out = os.path.join(scratch, "rollup")
    cli.main(["job", "daily_status_rollup", "--tables", sf001, "--out", out])
    df = spark.read.parquet(out)
    assert df.columns == ["day", "status", "currency", "orders_count", "total_amount", "avg_amount"]
    assert df.agg(F.sum("orders_count")).first()[0] > 0


def test_sink_command_writes_tables_and_dead_letters(spark, sf001, scratch):
    root = os.path.join(scratch, "sink")
    cli.main(["sink", "--tables", sf001, "--root", root, "--group", "sink-test"])
    outcomes = spark.read.parquet(os.path.join(root, "outcomes"))
    letters = spark.read.parquet(os.path.join(root, "orders-dlq"))
    assert letters.count() == outcomes.filter(F.col("target") == "dead_letter").count() > 0
    assert sorted(os.listdir(os.path.join(root, "tables"))) == ["customer_totals", "order_windows", "orders_raw"]
