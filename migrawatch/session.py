"""Session construction and shared-storage helpers."""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution (runtime
# broadcast of small shuffle sides, partition coalescing and skew-join splits).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "migrawatch",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the library's required settings."""
    running = SparkSession.getActiveSession() is not None
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if not running:
        ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers, wherever they run.

    Functions that run on workers are found by their module name, which only
    works by itself when every worker starts in the folder of the package.
    """
    folder = Path(__file__).parent
    archive = Path(tempfile.mkdtemp(prefix="package-")) / f"{folder.name}.zip"
    with zipfile.ZipFile(archive, "w") as files:
        for path in sorted(folder.rglob("*")):
            if path.suffix in (".py", ".sql"):
                files.write(path, path.relative_to(folder.parent))
    spark.sparkContext.addPyFile(str(archive))


def use_checkpoint_folder(spark: SparkSession) -> None:
    """Point checkpoints at the folder that ``spark.checkpoint.dir`` names.

    A session that runs in one process may leave the setting out and then gets
    a fresh temporary folder. On a cluster the setting is required, because
    executors do not share local folders.
    """
    context = spark.sparkContext
    if context._jsc.sc().getCheckpointDir().isDefined():
        return
    named = spark.conf.get("spark.checkpoint.dir", None)
    if not named:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        named = tempfile.mkdtemp(prefix="checkpoints-")
    context.setCheckpointDir(named)


def new_shared_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder that does not exist yet, next to the checkpoints."""
    use_checkpoint_folder(spark)
    return f"{spark.sparkContext._jsc.sc().getCheckpointDir().get()}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and read it back from the shared checkpoint folder.

    Iterative jobs call this once per round so that plans stay small, and jobs
    whose rows depend on how they were dealt to partitions call it to fix them.
    """
    use_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def store_step(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back as a table.

    For long loops of joins. A checkpoint carries size estimates and column
    constraints along, which grow with every round until planning takes longer
    than the work; a stored table starts afresh with its real size.
    """
    path = new_shared_folder(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_round(df: DataFrame, unfinished: Column) -> tuple[DataFrame, bool]:
    """``store_step`` that also tells whether any stored row is ``unfinished``."""
    stored = store_step(df)
    return stored, not stored.where(unfinished).isEmpty()


def complete_versions(spark: SparkSession, root: str, label: str = "version") -> list[int]:
    """Numbers of the ``label=N`` folders under ``root`` whose write finished, in order.

    ``root`` may be in any store that Spark can write to.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        return []
    names = [status.getPath().getName() for status in files.listStatus(path)]
    done = lambda name: files.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{root}/{name}/_SUCCESS"))
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith(f"{label}=") and done(n))
