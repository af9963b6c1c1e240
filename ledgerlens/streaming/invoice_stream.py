"""Invoice uploads arriving as a stream: ingest each micro-batch into raw and bronze.

Each micro-batch runs the batch ingest against the layer store and
publishes the raw lines, the new bronze lines, the per-upload counts and
the micro-batch id in one manifest commit.  A micro-batch replayed after a
restart finds its id already committed and is skipped, so every upload is
written and counted exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlens.operators.ingest import ingest_invoice_batch
from ledgerlens.schemas import INGEST_REPORT_SCHEMA
from ledgerlens.sources.layers import LayerStore
from ledgerlens.streaming.ledger_stream import run_available

UPLOAD_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("uploaded_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
])

REPORT = "ingest_report"
ARRIVAL_ORDER = ("uploaded_at", "upload_id", "line_no")


def run_invoice_stream(spark: SparkSession, source_dir: str, store: LayerStore, checkpoint: str) -> DataFrame:
    """Ingest the uploads that arrived in ``source_dir`` since the last call; returns the counts of all uploads so far."""
    store.schemas.setdefault(REPORT, INGEST_REPORT_SCHEMA)
    store.create()

    def ingest(batch: DataFrame, batch_id: int) -> None:
        done = store.note("stream_batch")
        if done is not None and batch_id <= done:
            return
        ingest_invoice_batch(batch, store, notes={"stream_batch": batch_id}, order=ARRIVAL_ORDER,
                             report_layer=REPORT)

    stream = spark.readStream.schema(UPLOAD_SCHEMA).parquet(source_dir)
    run_available(stream.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint))
    return store.read(REPORT)
