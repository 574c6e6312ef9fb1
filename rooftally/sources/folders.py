"""File system and materialization helpers for the cluster's shared storage."""

import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rooftally.session import WIDE_TABLE_SETTINGS, default_settings, is_local


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path``, so that local, HDFS and object-store paths all work."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it doesn't exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    statuses = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return sorted(status.getPath().getName() for status in statuses)


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a non-empty file, or a directory containing one at any depth."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        files = file_system.listFiles(hadoop_path, True)
        while files.hasNext():
            if files.next().getLen():
                return True
    return False


def signature(spark: SparkSession, paths: Iterable[str]) -> str:
    """Return a metadata-only fingerprint that changes when a file under ``paths`` is added, removed or rewritten."""
    existing_paths = [path for path in paths if exists(spark, path)]
    files = spark.read.load(existing_paths, "binaryFile", recursiveFileLookup=True)
    return files.selectExpr(
        "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    ).first()[0]


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as file:
        file.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a file written by :func:`write_text_file`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as file:
        return bytes(file.readAllBytes()).decode()


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may go without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="rooftally-"))
    return context.getCheckpointDir()


def get_application_dir(spark: SparkSession) -> str:
    """Return this application's subdirectory of the checkpoint root."""
    return f"{get_checkpoint_root(spark)}/rooftally-{spark.sparkContext.applicationId}"


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique temporary path on shared storage."""
    return f"{get_application_dir(spark)}/{purpose}-{uuid4().hex}"


def write_parquet(frame: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write a new Parquet table, failing if the path already exists."""
    with default_settings(frame.sparkSession, WIDE_TABLE_SETTINGS):
        frame.write.parquet(path, partitionBy=partition_by)


def read_back(frame: DataFrame, path: str) -> DataFrame:
    """Read the Parquet table written from ``frame``, using its schema. Any partition column comes last."""
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_and_read(frame: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame backed by it."""
    write_parquet(frame, path)
    return read_back(frame, path)


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize the DataFrame to a scratch table, which is deleted when the application exits.

    The table truncates the lineage, survives executor loss, and gives Spark size statistics for join planning.
    """
    path = new_temp_path(frame.sparkSession, "scratch")
    table = write_and_read(frame, path)
    file_system, hadoop_path = _resolve_hadoop_path(frame.sparkSession, path)
    file_system.deleteOnExit(hadoop_path)
    return table


def materialize_bucketed(
    frame: DataFrame, num_buckets: int, keys: Sequence[str]
) -> DataFrame:
    """Like :func:`materialize`, but bucket the table by ``keys`` so that joins on them don't shuffle it.

    Input already partitioned by ``keys`` into ``num_buckets`` partitions produces one file per bucket.
    """
    spark = frame.sparkSession
    table_name = f"rooftally_{uuid4().hex}"
    path = new_temp_path(spark, "scratch")
    frame.write.bucketBy(num_buckets, *keys).saveAsTable(
        table_name, "parquet", path=path
    )
    table = spark.table(table_name)
    # The DataFrame has resolved the files and bucket spec, so drop the catalog entry. The external files remain.
    spark.sql(f"DROP TABLE {table_name}")
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return table


@contextmanager
def scratch_table(spark: SparkSession, frame: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up on context exit so that long-running streams don't accumulate files.

    The table is bound to ``spark`` because a stateful stream's micro-batch session has adaptive execution disabled.
    """
    path = new_temp_path(spark, "scratch")
    try:
        write_parquet(frame, path)
        yield spark.read.schema(frame.schema).parquet(path)
    finally:
        file_system, hadoop_path = _resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)
