"""Shared storage utilities: working folders, lineage truncation and commit records.

Paths are resolved through Hadoop, so any file system that Spark can write to is supported.
"""

import json
import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the escaped, fully qualified URI that Spark resolves ``path`` to."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def remove_run_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Use only on folders this run created with ``unique_name``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a metadata folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver process and therefore share its local file system."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="epochlab-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """``out_dir``, or a new folder below ``spark.checkpoint.dir`` if the caller named none."""
    folder = out_dir or f"{_get_checkpoint_root(spark)}/epochlab/{unique_name(name)}"
    log.info("Writing %s to %s", name, folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession) -> str:
    """Make a new folder below ``spark.checkpoint.dir`` that lasts as long as the application."""
    folder = f"{_get_checkpoint_root(spark)}/epochlab/{unique_name('scratch')}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing them to shared storage and reading them back.

    Unlike a cache, the table survives executor loss and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class Journal:
    """A folder of small, immutable JSON records, each written atomically.

    Output goes to a uniquely named folder and is committed only once a record references it, so an
    interrupted attempt needs no cleanup before a retry.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def names(self) -> list[str]:
        names = list_names(self._spark, self._folder)
        return [name.removesuffix(".json") for name in names if name.endswith(".json")]

    def get(self, name: str) -> dict | None:
        file_system, hadoop_path = _resolve_hadoop_path(
            self._spark, f"{self._folder}/{name}.json"
        )
        if not file_system.exists(hadoop_path):
            return None
        stream = file_system.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def put(self, name: str, record: dict) -> None:
        file_system, hadoop_path = _resolve_hadoop_path(
            self._spark, f"{self._folder}/{name}.json"
        )
        _, staging_path = _resolve_hadoop_path(
            self._spark, f"{self._folder}/{unique_name('.draft')}"
        )
        stream = file_system.create(staging_path, False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        if file_system.exists(hadoop_path) or not file_system.rename(
            staging_path, hadoop_path
        ):
            raise FileExistsError(
                f"Another run has already recorded {name} in {self._folder}"
            )
