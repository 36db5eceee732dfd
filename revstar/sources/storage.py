"""Where jobs keep their outputs, and how a table is committed whole.

Everything is written below the shared folder the session names in
``spark.checkpoint.dir``, so that outputs and checkpoints survive the loss of an
executor and are visible to every node.  A table is written as numbered versions
(``<table>/v<N>``); a version counts only once Spark's committer has written its
``_SUCCESS`` marker, so a job stopped half-way leaves no half table behind and a
rerun simply writes the next version.  Appends add files to the current version.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def storage_root(spark: SparkSession) -> str:
    """The shared folder of this session: ``spark.checkpoint.dir``."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            # Spark appends a per-context folder; its parent is the configured one.
            root = current.rstrip("/").rsplit("/", 1)[0]
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write below the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{storage_root(spark)}/rdd")


def fingerprint(*parts: str) -> str:
    return hashlib.sha1("\x1f".join(parts).encode("utf-8")).hexdigest()[:16]


def input_fingerprint(spark: SparkSession, source_dir: str, names: list[str]) -> str:
    """Fingerprint of input tables: every file's path, size and modification time."""
    parts = [source_dir]
    for name in names:
        fs, jpath = _fs(spark, f"{source_dir.rstrip('/')}/{name}.parquet")
        if not fs.exists(jpath):
            parts.append(f"{name}:absent")
            continue
        for st in fs.listStatus(jpath):
            parts.append(f"{st.getPath()}:{st.getLen()}:{st.getModificationTime()}")
    return fingerprint(*parts)


def job_dir(spark: SparkSession, job: str, *key: str) -> str:
    """A folder for ``job``: stable for the same ``key``, fresh when no key is given."""
    suffix = fingerprint(*key) if key else uuid.uuid4().hex
    return f"{storage_root(spark)}/{job}/{suffix}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath)]


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text file (a marker or a built input file)."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Numbers of the versions of a table whose write committed."""
    done = []
    for name in list_children(spark, table_dir):
        if name.startswith("v") and name[1:].isdigit():
            if path_exists(spark, f"{table_dir}/{name}/_SUCCESS"):
                done.append(int(name[1:]))
    return sorted(done)


def current_version_path(spark: SparkSession, table_dir: str) -> str | None:
    versions = committed_versions(spark, table_dir)
    return f"{table_dir}/v{versions[-1]}" if versions else None


def next_version_path(spark: SparkSession, table_dir: str) -> str:
    """Path of the next version; numbers of uncommitted attempts are not reused."""
    taken = [
        int(n[1:]) for n in list_children(spark, table_dir)
        if n.startswith("v") and n[1:].isdigit()
    ]
    return f"{table_dir}/v{max(taken, default=0) + 1}"


def publish(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next committed version of a table; return its path.

    The input being read is never overwritten: a new version is written and
    becomes current only when complete.
    """
    spark = df.sparkSession
    path = next_version_path(spark, table_dir)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def append_rows(df: DataFrame, table_dir: str) -> str:
    """Append rows, matched by column name, to the current version of a table; return its path.

    Spark adds files for the new rows and leaves those there as they are.  The first append
    creates the table.
    """
    current = read_current(df.sparkSession, table_dir)
    if current is None:
        return publish(df, table_dir)
    path = current_version_path(df.sparkSession, table_dir)
    df.select(*current.columns).write.mode("append").parquet(path)
    return path


def replace_parts(df: DataFrame, path: str, part: str) -> None:
    """Write rows into a table partitioned by ``part``: the parts that ``df`` holds are replaced, and the files of
    all others stay as they are."""
    df.repartition(part).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(path)


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    path = current_version_path(spark, table_dir)
    return spark.read.parquet(path) if path else None


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
