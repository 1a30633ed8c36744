"""Where jobs write their tables, and small filesystem helpers.

Every table a job materialises (observation store versions, the hourly panel,
fitted scalers, model bundles, stream checkpoints) lives under the shared
folder that the cluster names in ``spark.checkpoint.dir``.  On a cluster that
folder must be shared storage (HDFS, S3, ...), so nothing here falls back to a
machine-local temporary folder unless the session runs in local mode.

File operations go through the Hadoop FileSystem API of the session, so they
work the same on local disk and on distributed storage.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: every instant is stored and bucketed in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def storage_root(spark: SparkSession) -> str:
    """Return the shared folder for written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only a
    local-mode session without that setting gets a fresh folder of its own,
    which is then also used as its checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running kilowave jobs")
    app = sc.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="kilowave-")
        sc.setCheckpointDir(_LOCAL_ROOTS[app] + "/rdd-checkpoints")
    return _LOCAL_ROOTS[app]


def new_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the storage root for one job's output."""
    return f"{storage_root(spark)}/kilowave/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in ``path`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isFile()) if fs.exists(jpath) else []


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a manifest) atomically: temp file, then rename."""
    fs, jpath = _fs(spark, path)
    tmp = spark._jvm.org.apache.hadoop.fs.Path(path + f".tmp-{uuid.uuid4().hex[:8]}")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if fs.exists(jpath):
        fs.delete(jpath, False)
    fs.rename(tmp, jpath)


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def input_stamp(spark: SparkSession, paths: list[str]) -> tuple:
    """Length and modification time of each input, to tell whether inputs changed."""
    out = []
    for p in paths:
        fs, jpath = _fs(spark, p)
        if not fs.exists(jpath):
            out.append((p, -1, -1))
            continue
        summary = fs.getContentSummary(jpath)
        out.append((p, int(summary.getLength()), int(fs.getFileStatus(jpath).getModificationTime())))
    return tuple(out)


#: Rows that one task holds at a time when a whole table is grouped.
ROWS_PER_TASK = 500_000


def partitions_for(spark: SparkSession, rows: int) -> int:
    """Partitions for ``rows`` rows: their number follows the table, so that the memory of one task does not."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    Reading the written table cuts the lineage, so a lost executor never
    recomputes the upstream plan, and later jobs get partition pruning.  Rows of
    one folder are brought together first: else every task writes a file to each.
    """
    writer = (df.hint("rebalance", *partition_by) if partition_by else df).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
