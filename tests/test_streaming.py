"""Streams over several micro-batches, stopped and restarted, equal the batch
result: the input folder first holds one chunk of a table, then the rest."""

import os
import shutil
import uuid

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ordertide import testing
from ordertide.operators import reliability
from ordertide.plans import stream_jobs, topic_jobs
from ordertide.plans.event_jobs import DEFAULT_CLOCK


def _split(src: str, dst: str, name: str, order: str, parts: int = 3) -> list[str]:
    """Split ``src`` into ``parts`` files of table ``name`` ordered by ``order``;
    returns the file paths in arrival order (not yet copied to ``dst``)."""
    t = pq.read_table(src)
    t = t.take(pc.sort_indices(t, sort_keys=[(order, "ascending")]))
    n = t.num_rows
    files = []
    for i in range(parts):
        chunk = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(dst, f"_{name}-{i}.parquet")
        pq.write_table(chunk, path)
        files.append(path)
    return files


def _land(path: str, folder: str, name: str, i: int) -> None:
    target = os.path.join(folder, f"{name}-{i}.parquet")
    shutil.copyfile(path, target)
    os.utime(target, (1_700_000_000 + i * 100, 1_700_000_000 + i * 100))


@pytest.fixture(scope="module")
def chunked(sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("chunked"))
    staged = str(tmp_path_factory.mktemp("staged"))
    events = _split(os.path.join(sf001, "order_events.parquet"), staged, "order_events", "broker_ts")
    changes = _split(os.path.join(sf001, "order_changes.parquet"), staged, "order_changes", "seq")
    msgs = _split(os.path.join(sf001, "topic_messages.parquet"), staged, "topic_messages", "timestamp")
    shutil.copyfile(os.path.join(sf001, "schema_subjects.parquet"), os.path.join(folder, "schema_subjects.parquet"))
    return folder, {"order_events": events, "order_changes": changes, "topic_messages": msgs}


def _run_in_two_steps(spark, job, chunked, table, **kw):
    """Run ``job`` on the first chunk, then restart it on the remaining ones."""
    base, files = chunked
    folder = os.path.join(base, f"run-{job.__name__}-{uuid.uuid4().hex[:8]}")
    os.makedirs(folder, exist_ok=True)
    shutil.copyfile(os.path.join(base, "schema_subjects.parquet"), os.path.join(folder, "schema_subjects.parquet"))
    root = os.path.join(folder, "_work")
    _land(files[table][0], folder, table, 0)
    job(spark, folder, root=root, max_files=1, **kw)
    for i, f in enumerate(files[table][1:], start=1):
        _land(f, folder, table, i)
    return folder, job(spark, folder, root=root, max_files=1, **kw)


SQL_CHECKED = [
    stream_jobs.read_order_topic,
    stream_jobs.running_totals_stream,
    stream_jobs.trailing_sum_stream,
    stream_jobs.trailing_count_stream,
    stream_jobs.customer_totals_stream,
    stream_jobs.maintain_status_daily,
    stream_jobs.maintain_customer_daily,
    stream_jobs.maintain_order_state,
    stream_jobs.log_consumer_groups,
    stream_jobs.committed_positions,
    stream_jobs.stream_order_outputs,
]


def test_retry_consumer_restart(spark, chunked):
    def fail_twice(batch, attempt):
        # made-up handler for the test: every event fails on its first two tries
        import pandas as pd

        return pd.Series(["not yet" if attempt < 3 else None] * len(batch), index=batch.index, dtype=object)

    folder, out = _run_in_two_steps(spark, stream_jobs.retry_dead_letter_consumer, chunked, "order_events", handler=fail_twice, backoff=0.0)
    rows = out.groupBy("attempts", "outcome").count().collect()
    assert [(r["attempts"], r["outcome"]) for r in rows] == [(3, "processed")]
    n = spark.read.parquet(os.path.join(folder, "order_events-*.parquet")).dropDuplicates(["partition", "offset"]).count()
    assert out.count() == n == out.dropDuplicates(["partition", "offset"]).count()


def test_retry_consumer_dead_letters(spark, chunked):
    folder, out = _run_in_two_steps(spark, stream_jobs.retry_dead_letter_consumer, chunked, "order_events", backoff=0.0)
    problems = testing.compare(out, testing.reference_sql("retry_dead_letter_consumer"), folder)
    assert not problems, problems
    letters = spark.read.parquet(os.path.join(folder, "_work", "orders-dlq"))
    assert letters.count() == out.filter(F.col("outcome") == "dead_letter").count()
    assert letters.filter(F.col("headers")[0]["key"] != "error").count() == 0


def test_batch_loader_restart(spark, chunked):
    folder, out = _run_in_two_steps(spark, stream_jobs.batch_load_events, chunked, "order_events")
    n = spark.read.parquet(os.path.join(folder, "order_events-*.parquet")).dropDuplicates(["partition", "offset"]).count()
    assert out.count() == n == out.dropDuplicates(["partition", "offset"]).count()
    assert out.groupBy("batch").count().agg(F.max("count")).first()[0] <= 50


def test_sink_restart_equals_batch_outcomes(spark, chunked):
    folder, out = _run_in_two_steps(spark, stream_jobs.load_analytics_tables, chunked, "topic_messages")
    want = topic_jobs.sink_outcomes(spark, folder)
    got = sorted(tuple(r) for r in out.select("topic", "partition", "offset", "target").collect())
    assert got == sorted(tuple(r) for r in want.select("topic", "partition", "offset", "target").collect())
    tables = os.listdir(os.path.join(folder, "_work", "tables"))
    assert sorted(tables) == ["customer_totals", "order_windows", "orders_raw"]
    raw = spark.read.parquet(os.path.join(folder, "_work", "tables", "orders_raw"))
    assert raw.count() == out.filter(F.col("target") == "orders_raw").count()
    assert "month" in raw.columns


def test_read_output_topics_restart(spark, chunked):
    folder, out = _run_in_two_steps(spark, stream_jobs.read_output_topics, chunked, "topic_messages")
    problems = testing.compare(out, testing.reference_sql("read_output_topics"), folder)
    assert not problems, problems


def test_default_handler_fails_only_cancellations():
    import pandas as pd

    batch = pd.DataFrame({"eventType": ["OrderCancelled", "OrderPaid", None, "OrderCancelled "]})
    res = reliability.fail_cancelled(batch, 1)
    assert [x is not None for x in res] == [True, False, False, False]
    tried = reliability.retry_batch(batch, reliability.fail_cancelled, 3, 0.0)
    assert tried["attempts"].tolist() == [3, 1, 1, 1]


def _drop_last_commit(checkpoint: str) -> int:
    """Remove the newest commit marker of a checkpoint this test created, so
    the next start replays that batch under the same batch id."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    return last


@pytest.mark.parametrize(
    "job, checkpoint",
    [
        (stream_jobs.maintain_status_daily, "checkpoint"),
        (stream_jobs.load_analytics_tables, "checkpoints/orders-sink"),
        (stream_jobs.running_totals_stream, "checkpoint"),
    ],
    ids=lambda x: getattr(x, "__name__", x),
)
def test_replayed_batch_changes_nothing(spark, chunked, job, checkpoint):
    table = "topic_messages" if job is stream_jobs.load_analytics_tables else "order_events"
    folder, first = _run_in_two_steps(spark, job, chunked, table)
    before = sorted(tuple(r) for r in first.collect())
    root = os.path.join(folder, "_work")
    _drop_last_commit(os.path.join(root, checkpoint))
    again = job(spark, folder, root=root, max_files=1)
    assert sorted(tuple(r) for r in again.collect()) == before
