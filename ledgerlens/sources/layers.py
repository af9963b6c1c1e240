"""Stored raw / bronze / silver layers with atomic appends and replaces.

A store is a folder holding one sub-folder per layer.  Every write adds a
new segment ``<layer>/seg=<n>/`` (optionally partitioned further, e.g. by
invoice month) and then publishes a new manifest version naming the
segments each layer is made of.  Manifests are created with
"create-if-absent", so publishing is atomic and concurrent writers cannot
both win.  Segments have random names and manifests appear by rename, so a
failed or abandoned write only leaves segments no manifest names:
readers never see them, and the previous content stays complete.  Readers
take the latest manifest and read the named segments with partition
pruning on ``seg``.  A layer may also start from an existing read-only
dataset (``base``), so a store never has to copy its input.
"""

from __future__ import annotations

import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.schemas import LAYER_SCHEMAS

MANIFEST_DIR = "_manifest"


class EmptyContentError(ValueError):
    """A replace with no rows was refused; the stored layer is unchanged."""


class Files:
    """Small-file access through Hadoop's FileSystem, so paths may be HDFS or object stores."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._path(p).getFileSystem(self._conf)

    def exists(self, p: str) -> bool:
        return self._fs(p).exists(self._path(p))

    def list_names(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs(p).listStatus(self._path(p))]

    def shared_uri(self, p: str) -> str:
        """``p`` with the scheme that Spark would read it by, so that workers find the same place."""
        uri = self._fs(p).makeQualified(self._path(p)).toString()
        return "file://" + uri.removeprefix("file:") if uri.startswith("file:/") and not uri.startswith("file://") else uri

    def state(self, p: str) -> list[tuple[str, int, int]]:
        """(path, length, modification time) of the file ``p`` or of every file below it."""
        found, files = [], self._fs(p).listFiles(self._path(p), True)
        while files.hasNext():
            f = files.next()
            found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
        return sorted(found)

    def read_text(self, p: str) -> str:
        stream = self._fs(p).open(self._path(p))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def create_text(self, p: str, text: str) -> bool:
        """Write a new file that appears complete or not at all; False when it already exists (another writer won)."""
        folder, _, name = p.rpartition("/")
        draft = f"{folder}/.{name}-{uuid.uuid4().hex}"
        out = self._fs(p).create(self._path(draft), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        hadoop = self._jvm.org.apache.hadoop.fs
        no_overwrite = self._gateway.new_array(hadoop.Options.Rename, 0)
        try:
            hadoop.FileContext.getFileContext(self._fs(p).getUri(), self._conf).rename(self._path(draft), self._path(p), no_overwrite)
        except Py4JJavaError as error:
            self._fs(p).delete(self._path(draft), False)
            if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
                return False
            raise
        return True


class LayerStore:
    """The raw, bronze and silver layers kept below ``root``."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(LAYER_SCHEMAS if schemas is None else schemas)
        self._files = Files(spark)

    # --- manifest ------------------------------------------------------------------
    def _versions(self) -> list[int]:
        names = self._files.list_names(f"{self.root}/{MANIFEST_DIR}")
        return sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())

    def manifest(self) -> tuple[int, dict]:
        versions = self._versions()
        if not versions:
            return 0, {"layers": {}, "notes": {}}
        v = versions[-1]
        return v, json.loads(self._files.read_text(f"{self.root}/{MANIFEST_DIR}/{v:08d}.json"))

    def _publish(self, version: int, content: dict) -> None:
        path = f"{self.root}/{MANIFEST_DIR}/{version + 1:08d}.json"
        if not self._files.create_text(path, json.dumps(content, sort_keys=True)):
            raise RuntimeError("another writer changed the store; nothing was published")

    # --- reads ---------------------------------------------------------------------
    def layers(self) -> list[str]:
        return sorted(self.manifest()[1]["layers"])

    def note(self, key: str):
        """A value recorded with the latest manifest (e.g. the last processed batch)."""
        return self.manifest()[1].get("notes", {}).get(key)

    def read(self, layer: str) -> DataFrame:
        """The committed content of a layer (empty with its schema when it has none)."""
        entry = self.manifest()[1]["layers"].get(layer, {"bases": [], "segments": []})
        schema = self.schemas[layer]
        parts = []
        for base in entry["bases"]:
            parts.append(self.spark.read.schema(schema).parquet(base))
        if entry["segments"]:
            seg_schema = T.StructType(list(schema.fields) + [T.StructField("seg", T.LongType())])
            df = (self.spark.read.schema(seg_schema).parquet(f"{self.root}/{layer}")
                  .filter(F.col("seg").isin(entry["segments"])).drop("seg"))
            parts.append(df)
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select(*schema.fieldNames())

    # --- writes --------------------------------------------------------------------
    def create(self, bases: dict[str, str] | None = None) -> None:
        """Create the layers that are missing (idempotent); ``bases`` names read-only starting datasets."""
        version, content = self.manifest()
        changed = False
        for layer in self.schemas:
            if layer not in content["layers"]:
                base = (bases or {}).get(layer)
                content["layers"][layer] = {"bases": [base] if base else [], "segments": []}
                changed = True
        if changed or version == 0:
            self._publish(version, content)

    def _write_segment(self, layer: str, df: DataFrame, seg: int, partition_by: list[str] | None) -> None:
        schema = self.schemas[layer]
        aligned = align(df, schema)
        writer = aligned.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/{layer}/seg={seg}")

    def commit(self, appends: dict[str, DataFrame] | None = None, replaces: dict[str, DataFrame] | None = None,
               partition_by: dict[str, list[str]] | None = None, notes: dict | None = None, refuse_empty: tuple[str, ...] = ()) -> int:
        """Write new segments, then publish them together in one manifest version.

        Appended segments join their layer; a replaced layer keeps only its new
        segment.  Until the manifest is published nothing is visible, so a
        failure at any point leaves every layer as it was.  Returns the new version.
        """
        version, content = self.manifest()
        for kind, frames in (("append", appends or {}), ("replace", replaces or {})):
            for layer, df in frames.items():
                seg = uuid.uuid4().int >> 65  # a name of its own, so a failed attempt is never in the way
                self._write_segment(layer, df, seg, (partition_by or {}).get(layer))
                entry = content["layers"].setdefault(layer, {"bases": [], "segments": []})
                if kind == "replace":
                    entry["bases"], entry["segments"] = [], [seg]
                else:
                    entry["segments"].append(seg)
                if layer in refuse_empty and self.spark.read.parquet(f"{self.root}/{layer}/seg={seg}").isEmpty():
                    raise EmptyContentError(f"refusing to replace layer {layer} with no rows")
        content.setdefault("notes", {}).update(notes or {})
        self._publish(version, content)
        return version + 1

    def replace(self, layer: str, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Replace a whole layer atomically; empty new content is refused and changes nothing."""
        return self.commit(replaces={layer: df}, partition_by={layer: partition_by} if partition_by else None, refuse_empty=(layer,))


def align(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` with exactly the columns of ``schema``: missing ones added as nulls, types cast."""
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)
