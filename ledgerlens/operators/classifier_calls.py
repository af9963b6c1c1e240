"""Asking an outside classifier about merchants, batch by batch, in Spark's tasks.

The classifier is a function that takes the rows of one batch and returns a reply text, a JSON array with one
object for each merchant.  A call that fails is repeated after a pause.  A batch that still fails, or whose
reply isn't readable, is asked again in halves, so that one bad merchant doesn't cost the others their category; a
merchant that fails on its own gets ``not_found`` and a note for manual review.

Every answered batch is stored at once in a log folder.  A task that runs again, or a later run over
the same merchants, finds the reply there and doesn't call again.
"""

from __future__ import annotations

import hashlib
import json
import re
import time
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.layers import Files
from ledgerlens.sources.replies import parse_classifier_replies

#: Rows of one batch (``id`` and any other columns) → reply text.
Call = Callable[[list[dict]], str]


def is_readable(reply: str | None) -> bool:
    """Whether a reply is a JSON array of objects, in a code fence or not."""
    try:
        found = json.loads(re.sub(r"^```[^\n]*\n|\n?```\s*$", "", (reply or "").strip()))
    except ValueError:
        return False
    return isinstance(found, list) and all(isinstance(x, dict) for x in found)


def ask(call: Call, rows: list[dict], attempts: int, pause: float) -> Iterator[tuple[list[str], str | None]]:
    """Merchants and reply of each call that settles some of ``rows``."""
    reply = None
    for attempt in range(attempts):
        try:
            reply = call(rows)
            break
        except Exception:  # an outside service may fail in any way; its merchants are kept for manual review
            if attempt + 1 < attempts:
                time.sleep(pause * 2 ** attempt)
    if is_readable(reply) or len(rows) == 1:
        yield [r["id"] for r in rows], reply
    else:
        half = len(rows) // 2
        yield from ask(call, rows[:half], attempts, pause)
        yield from ask(call, rows[half:], attempts, pause)


def classify_batches(batches: DataFrame, labels: DataFrame, call: Call, log_dir: str, attempts: int = 3, pause: float = 1.0) -> DataFrame:
    """``id``, ``category``, ``motivation`` and ``categorized_by`` of the merchants in ``batches`` (``id``, ``batch_no``, ...).

    A merchant that its reply leaves out has no row; names are recognised in any case.  ``log_dir`` must be
    a folder that all workers share.
    """
    log = Files(batches.sparkSession).shared_uri(log_dir)

    def run(table: pa.Table) -> pa.Table:
        rows = table.sort_by("id").to_pylist()
        files, base = pyarrow.fs.FileSystem.from_uri(log)
        path = f"{base}/{hashlib.sha256(json.dumps([r['id'] for r in rows]).encode()).hexdigest()}.json"
        if files.get_file_info(path).type == pyarrow.fs.FileType.NotFound:
            files.create_dir(base, recursive=True)
            draft = f"{path}.{uuid.uuid4().hex}"
            with files.open_output_stream(draft) as out:
                out.write(json.dumps(list(ask(call, rows, attempts, pause))).encode())
            files.move(draft, path)
        with files.open_input_stream(path) as stored:
            merchants, replies = zip(*json.loads(stored.read()))
        number = rows[0]["batch_no"] * len(rows)
        return pa.table({"reply_id": pa.array([number * 64 + i for i in range(len(replies))], pa.int64()),
                         "merchants": pa.array(merchants, pa.list_(pa.string())), "reply": pa.array(replies, pa.string())})

    replies = batches.groupBy("batch_no").applyInArrow(run, "reply_id long, merchants array<string>, reply string")
    name = lambda c: F.upper(F.trim(c))
    parsed = parse_classifier_replies(replies, labels)
    answers = parsed.groupBy(name("id").alias("_name")).agg(F.min_by(F.struct("category", "motivation", "categorized_by"), "reply_id").alias("_a"))
    return batches.join(answers, name("id") == F.col("_name")).select("id", "_a.*")
