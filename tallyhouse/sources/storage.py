"""Directory and small JSON file utilities for any Hadoop-compatible file system."""

import json
import tempfile
import uuid
from contextlib import closing
from typing import Any

from py4j.java_gateway import is_instance_of
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, xxhash64

# A small, JSON-serializable summary of a job run.
Report = dict[str, Any]


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all machines see, named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can read and write"
            )
        folder = tempfile.mkdtemp(prefix="tallyhouse-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique path in the shared directory for a run with no explicit output folder."""
    return f"{get_shared_folder(spark)}/tallyhouse/{job_name}-{uuid.uuid4().hex[:12]}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so it can be reused without recomputation."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_raw_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the file system and path, bypassing Hadoop's local checksum files since reports may be hand-edited."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if is_instance_of(
        spark.sparkContext._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"
    ):
        fs = fs.getRawFileSystem()
    return fs, hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, with its scheme and no relative components."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_file_metadata(spark: SparkSession, folder: str) -> dict[str, list[int]]:
    """Return the size and modification time of each entry in ``folder``, excluding hidden ones that Spark skips."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    statuses = {
        status.getPath().getName(): status for status in fs.listStatus(hadoop_path)
    }
    return {
        name: [status.getLen(), status.getModificationTime()]
        for name, status in statuses.items()
        if not name.startswith(("_", "."))
    }


def fingerprint(spark: SparkSession, path: str) -> dict[str, Any]:
    """Fingerprint a file or directory by file sizes and modification times to detect new data at the same path."""
    if not exists(spark, path):
        raise FileNotFoundError(path)
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    metadata_hash = bit_xor(xxhash64("path", "length", "modificationTime"))
    stats = files_df.agg(
        count("*").alias("files"),
        F.sum("length").alias("bytes"),
        metadata_hash.alias("stamp"),
    ).first()
    return {"path": qualify_path(spark, path), **stats.asDict()}


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing file."""
    fs, hadoop_path = _get_raw_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def write_document(spark: SparkSession, path: str, document: Any) -> None:
    write_text(
        spark, path, json.dumps(document, indent=2, ensure_ascii=False, default=str)
    )


def read_document(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _get_raw_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def find_document(spark: SparkSession, path: str) -> Any | None:
    """The document at ``path``, or None if it is absent or its writer was stopped halfway."""
    try:
        return read_document(spark, path)
    except (FileNotFoundError, json.JSONDecodeError, UnicodeDecodeError):
        return None
