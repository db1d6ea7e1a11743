"""Retrying handlers and routing what still fails.

A handler works on a pandas batch of events and returns, per row, ``None`` on
success or the failure text.  Each task first tries its rows once, passing
successes on at once and keeping only the failed rows; those are retried
together -- one wait of ``backoff`` seconds per round, not per row or batch --
up to ``attempts`` tries in total.  A task retries what it keeps when that
reaches a set number of rows, so its memory does not grow with the share of
failures.  A row that succeeded is never tried again.  There are no more tasks
than cores, as each task with a failure waits: in many small tasks the waits
would add up.
"""

from __future__ import annotations

import time
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame

Handler = Callable[[pd.DataFrame, int], pd.Series]

RETRY_COLUMNS = "attempts int, error string"


def fail_cancelled(batch: pd.DataFrame, attempt: int) -> pd.Series:
    """The default handler: every exact ``OrderCancelled`` event fails."""
    bad = batch["eventType"] == "OrderCancelled"
    return pd.Series([("cancelled order handler raised" if b else None) for b in bad.fillna(False)], index=batch.index, dtype=object)


def per_row(fn: Callable[[dict], None]) -> Handler:
    """Adapt a handler of one event (raising on failure) to the batch form."""

    def handler(batch: pd.DataFrame, attempt: int) -> pd.Series:
        out = []
        for rec in batch.to_dict("records"):
            try:
                fn(rec)
                out.append(None)
            except Exception as exc:
                out.append(f"{type(exc).__name__}: {exc}" or type(exc).__name__)
        return pd.Series(out, index=batch.index, dtype=object)

    return handler


def retry_batch(batch: pd.DataFrame, handler: Handler, attempts: int, backoff: float, errors: pd.Series | None = None) -> pd.DataFrame:
    """``attempts`` and ``error`` for every row of ``batch``; ``errors`` are those of a first try already made."""
    tried = 0 if errors is None else 1
    tries = pd.Series(tried, index=batch.index, dtype="int32")
    errors = pd.Series(None if errors is None else errors.to_numpy(), index=batch.index, dtype=object)
    pending = batch.index[errors.notna()] if tried else batch.index
    for attempt in range(tried + 1, attempts + 1):
        if len(pending) == 0:
            break
        if attempt > 1 and backoff > 0:
            time.sleep(backoff)
        res = handler(batch.loc[pending], attempt)
        tries.loc[pending] = attempt
        errors.loc[pending] = res.values
        pending = res.index[res.notna()]
    return pd.DataFrame({"attempts": tries, "error": errors})


def process_with_retry(
    df: DataFrame,
    handler: Handler = fail_cancelled,
    attempts: int = 3,
    backoff: float = 1.0,
    keep: list[str] | None = None,
    held_rows: int = 50_000,
) -> DataFrame:
    """Run ``handler`` over every row with retries; adds ``attempts`` and ``error``.

    Runs in ``mapInPandas`` on the executors, one Arrow batch at a time.  A task
    holds up to ``held_rows`` failed rows, and those of one batch, before it retries them.
    """
    keep = keep or df.columns
    out_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*keep).schema.fields)
    out_schema = f"{out_schema}, {RETRY_COLUMNS}"

    def run(batches):
        failed, held = [], 0

        def retried():
            rows = pd.concat([b for b, _ in failed], ignore_index=True)
            result = retry_batch(rows, handler, attempts, backoff, pd.concat([e for _, e in failed], ignore_index=True))
            return pd.concat([rows[keep], result], axis=1)

        for b in batches:
            b = b.reset_index(drop=True)
            err = handler(b, 1)
            ok = err.isna().to_numpy()
            if ok.any():
                yield b.loc[ok, keep].assign(attempts=1, error=None)
            if not ok.all():
                failed.append((b.loc[~ok], err[~ok]))
                held += len(failed[-1][0])
            if held >= held_rows:
                yield retried()
                failed, held = [], 0
        if failed:
            yield retried()

    return df.coalesce(df.sparkSession.sparkContext.defaultParallelism).mapInPandas(run, out_schema)
