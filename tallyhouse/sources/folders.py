"""Hadoop FileSystem helpers for local, HDFS and object store paths."""

from pyspark.sql import SparkSession

_TEMP_FOLDERS: set[str] = set()


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme of the file system Spark would read it from."""
    filesystem, hadoop_path = _locate(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _locate(spark, path)
    return filesystem.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    filesystem, hadoop_path = _locate(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Return the values of the folder's `column=value` partitions."""
    prefix = f"{column}="
    return [
        name.removeprefix(prefix)
        for name in list_names(spark, folder)
        if name.startswith(prefix)
    ]


def write_note(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Atomically create a small text file by writing a temporary file and renaming it."""
    overwrite_note(spark, folder, f"_{name}.draft", text)
    move(spark, f"{folder}/_{name}.draft", f"{folder}/{name}")


def overwrite_note(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Overwrite a small text file in place. Not atomic: a crash may leave a partial file."""
    filesystem, hadoop_path = _locate(spark, f"{folder}/{name}")
    stream = filesystem.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_metadata_file(spark: SparkSession, folder: str, name: str) -> str:
    filesystem, hadoop_path = _locate(spark, f"{folder}/{name}")
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    filesystem, source_path = _locate(spark, source)
    target_path = _locate(spark, target)[1]
    filesystem.mkdirs(target_path.getParent())
    if not filesystem.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def create_temp_folder(spark: SparkSession, folder: str) -> None:
    """Create a new folder that is removed when the application ends."""
    filesystem, hadoop_path = _locate(spark, folder)
    if filesystem.exists(hadoop_path):
        raise FileExistsError(folder)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    _TEMP_FOLDERS.add(folder)


def remove_temp_folder(spark: SparkSession, folder: str) -> None:
    """Remove a temporary folder early. Raises `ValueError` unless `create_temp_folder` created it in this run."""
    if folder not in _TEMP_FOLDERS:
        raise ValueError(f"{folder} is not a temporary folder of this run")
    _TEMP_FOLDERS.remove(folder)
    filesystem, hadoop_path = _locate(spark, folder)
    filesystem.delete(hadoop_path, True)
    filesystem.cancelDeleteOnExit(hadoop_path)
