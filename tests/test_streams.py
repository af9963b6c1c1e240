"""Streams that stop, fail and go on give what one batch run gives."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens import tables as t
from ledgerlens.operators.shaping import dedup_charges
from ledgerlens.session import new_work_dir
from ledgerlens.sources.layers import LayerStore
from ledgerlens.streaming.ledger_stream import current_monthly_spend, kept_lines, monthly_sums, run_ledger_stream, shaped_lines


class FailsAfterCommit(LayerStore):
    """Publishes, then breaks off once, as if the process had died before the stream noted its progress."""

    failed = False

    def commit(self, *args, **kwargs):
        version = super().commit(*args, **kwargs)
        if not self.failed and any("batch" in key for key in kwargs.get("notes") or {}):
            self.failed = True
            raise RuntimeError("stopped after publishing")
        return version


def test_ledger_stream_equals_batch_after_stops_and_a_failure(spark, odd_dir):
    work = new_work_dir(spark, "test-ledger-stream")
    ledger, aliases = t.read_table(spark, odd_dir, t.LEDGER), t.read_table(spark, odd_dir, t.MERCHANT_ALIASES)
    middle = ledger.agg(F.expr("percentile_approx(ingested_at, 0.5)")).first()[0]
    store = FailsAfterCommit(spark, f"{work}/store", {})
    run = lambda: run_ledger_stream(spark, f"{work}/in", store, f"{work}/checkpoint", aliases)
    ledger.where(F.col("ingested_at") <= middle).write.parquet(f"{work}/in")
    with pytest.raises(Exception, match="stopped after publishing"):
        run()
    run()
    ledger.where(F.col("ingested_at") > middle).write.mode("append").parquet(f"{work}/in")
    run()
    run()
    first = dedup_charges(ledger)
    assert sorted(kept_lines(store).collect()) == sorted(first.select("line_id", "ingested_at").collect())
    assert {tuple(r) for r in current_monthly_spend(store).collect()} == {tuple(r) for r in monthly_sums(shaped_lines(first, aliases)).collect()}
