"""Where stored tables and checkpoints live.

Jobs that keep intermediate results (index stages, quarantines, stream state)
write them under the folder named by ``spark.checkpoint.dir``. On a cluster
that setting must point at shared storage; only a local-mode session without
it gets a fresh private folder, so that tests and single-machine runs work.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a private one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="termweave-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder, for one run's outputs."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def stable_path(spark: SparkSession, name: str, *parts: str) -> str:
    """A folder path that is the same for the same name and inputs, so a rerun finds it."""
    import hashlib

    digest = hashlib.sha1("\x00".join(parts).encode("utf-8")).hexdigest()[:16]
    return os.path.join(shared_dir(spark), f"{name}-{digest}")


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a completed Parquet write (with its _SUCCESS marker) sits at ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS"))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` unless a completed copy is there; return the stored table.

    Reading back the written table cuts the lineage, so later stages start from
    files rather than recomputing, and a restarted job skips finished stages.
    """
    spark = df.sparkSession
    if not table_exists(spark, path):
        df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder and continue from there."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back (lineage cut).

    Cheaper than an RDD checkpoint for wide tables: columnar, compressed, and
    later scans prune columns and push filters.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def input_signature(spark: SparkSession, path: str) -> str:
    """Names, sizes and modification times of the files under ``path``, to key stored results."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    it = fs.listFiles(hpath, True)
    parts = []
    while it.hasNext():
        st = it.next()
        parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return "|".join(sorted(parts))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file through the Hadoop file system (shared storage on a cluster)."""
    _, hpath, fs = _fs(spark, path)
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    jvm, hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    stream.close()
    return bytes(data).decode("utf-8")


class CommitLog:
    """Numbered commits under ``root/_commits``: each lists the batches that it applied.

    A file holds one commit or, from a run that applies many batches, one a paragraph; it bears
    the number of its first. A commit file is written only after the tables it stands for are complete, so
    a stopped job resumes from the last commit and re-applying a committed
    batch is skipped. Every file is read once per log object.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._read = 0
        self._applied: list[str] = []

    def latest(self) -> tuple[int, list[str]]:
        """The number of the last commit and the keys of all batches applied so far, in order."""
        while (text := read_text_file(self.spark, self._file(self._read + 1))) is not None:
            self._read += len(text.strip("\n").split("\n\n"))
            self._applied += [line for line in text.splitlines() if line]
        return self._read, list(self._applied)

    def snapshot(self, n: int, name: str) -> str:
        return os.path.join(self.root, f"v{n:08d}", name)

    def tables_since_base(self, n: int, base: str = "pages", delta: str = "delta") -> list[str]:
        """Paths of the last full ``base`` table at or before commit ``n`` and of the deltas after it."""
        b = n
        while b > 0 and not table_exists(self.spark, self.snapshot(b, base)):
            b -= 1
        paths = [self.snapshot(b, base)] if b > 0 else []
        return paths + [self.snapshot(i, delta) for i in range(b + 1, n + 1)]

    def stored(self, name: str, after: int = 0) -> list[int]:
        """Numbers after ``after``, up to the last commit, under which a complete table ``name`` lies, from one listing of the folder."""
        jvm, hpath, fs = _fs(self.spark, self.root)
        found = [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
        numbers = sorted(int(v[1:]) for v in found if v[:1] == "v" and v[1:].isdigit())
        return [n for n in numbers if after < n <= self.latest()[0] and table_exists(self.spark, self.snapshot(n, name))]

    def commit(self, n: int, keys: list[str]) -> None:
        write_text_file(self.spark, self._file(n), "\n".join(keys) + "\n")

    def commit_each(self, n: int, keys: list[str]) -> None:
        """Commit every batch on its own, in order, the first one under the number ``n``."""
        write_text_file(self.spark, self._file(n), "\n\n".join(keys) + "\n")

    def _file(self, n: int) -> str:
        return os.path.join(self.root, "_commits", f"{n:08d}")
