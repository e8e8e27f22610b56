"""Working storage that every executor can reach, under the folder named by `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import when

from portledger.session import override_sql_conf

# Without this, shuffle files stay on the executors until their plan is garbage collected.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_staging_dirs: ContextVar[list[str] | None] = ContextVar("stages", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode may fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="portledger-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in shared storage."""
    return f"{get_checkpoint_dir(spark)}/portledger/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write `df` as Parquet to `path`, or to a new staging directory by default, and read it back.

    The result survives executor loss, has no lineage to recompute, and has accurate size statistics for join planning.
    """
    path = path or _new_staging_dir(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` and return it with its row count. Counting reads only the Parquet footers."""
    materialized_df = materialize(df)
    return materialized_df, materialized_df.count()


def materialize_split(
    df: DataFrame, condition: Column
) -> tuple[DataFrame | None, DataFrame | None]:
    """Materialize the rows that match `condition` and the remaining rows in one pass. An empty side is `None`."""
    spark = df.sparkSession
    path = _new_staging_dir(df.sparkSession)
    df.withColumn("side", when(condition, "met").otherwise("unmet")).write.partitionBy(
        "side"
    ).parquet(path)
    written_partitions = list_folder(spark, path)
    matched_df, unmatched_df = (
        (
            spark.read.schema(df.schema).parquet(f"{path}/{partition}")
            if partition in written_partitions
            else None
        )
        for partition in ("side=met", "side=unmet")
    )
    return matched_df, unmatched_df


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the staging directories that `materialize` created inside the block.

    Use it for steps that persist their result before exiting. Without it, a long-running stream would fill the storage.
    """
    created_dirs = []
    token = _staging_dirs.set(created_dirs)
    try:
        yield
    finally:
        _staging_dirs.reset(token)
        for staging_dir in created_dirs:
            fs, path = _resolve_hadoop_path(spark, staging_dir)
            fs.delete(path, True)


def with_staging(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-step operator to run eagerly, materialize its result and clean up its intermediate data."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        result_dir = _new_staging_dir(spark)
        with staging_scope(spark), override_sql_conf(spark, _SHUFFLE_CLEANUP_SETTINGS):
            return materialize(operator(df, *args, **kwargs), result_dir)

    return wrapper


def _new_staging_dir(spark: SparkSession) -> str:
    staging_dir = new_scratch_path(spark, "stage")
    scope_dirs = _staging_dirs.get()
    if scope_dirs is not None:
        scope_dirs.append(staging_dir)
    return staging_dir


def qualify_path(spark: SparkSession, location: str, encoded: bool = True) -> str:
    """Return `location` as a fully qualified URI, so that task code and Spark resolve it identically.

    Pass `encoded=False` for Spark's own APIs, which expect paths without percent-encoding.
    """
    fs, path = _resolve_hadoop_path(spark, location)
    qualified_path = fs.makeQualified(path)
    return (
        qualified_path.toUri().toASCIIString() if encoded else qualified_path.toString()
    )


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether `location` is a file rather than a directory."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.getFileStatus(path).isFile()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder` on any Hadoop file system, or an empty list if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob pattern."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


def get_file_version(spark: SparkSession, file_path: str) -> str:
    """Return a version string, built from modification time and size, that changes when the file is replaced."""
    fs, path = _resolve_hadoop_path(spark, file_path)
    status = fs.getFileStatus(path)
    return f"{status.getModificationTime()}-{status.getLen()}"


def publish_folder(spark: SparkSession, temp_dir: str, target_dir: str) -> None:
    """Rename a fully written `temp_dir` to `target_dir`, making it visible to readers."""
    fs, path = _resolve_hadoop_path(spark, target_dir)
    fs.mkdirs(path.getParent())
    if fs.exists(path) or not fs.rename(_resolve_hadoop_path(spark, temp_dir)[1], path):
        raise OSError(f"{temp_dir} could not become {target_dir}.")


def read_text(spark: SparkSession, file_path: str) -> str:
    """Return the contents of a small text file."""
    fs, path = _resolve_hadoop_path(spark, file_path)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, file_path: str, text: str) -> None:
    """Create a small text file, failing if it already exists."""
    fs, path = _resolve_hadoop_path(spark, file_path)
    with closing(fs.create(path, False)) as stream:
        stream.write(bytearray(text.encode()))


def create_marker(spark: SparkSession, file_path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    write_text(spark, file_path, "")


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
