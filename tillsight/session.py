"""Session helpers: scratch and output locations, and a local session builder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

OUTPUT_CONF = "tillsight.output.dir"


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )


def scratch_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names in ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage. Only a local-mode session
    without it gets a fresh private folder, so tests and single-machine runs work.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _configured_checkpoint_dir(spark)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="tillsight-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Folder for written result tables: ``tillsight.output.dir`` if set,
    else a ``tillsight-output`` folder under the shared checkpoint folder."""
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured.rstrip("/")
    return scratch_dir(spark).rstrip("/") + "/tillsight-output"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder for one run of a writing job."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; a store that cannot be read raises."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def input_version(spark: SparkSession, path: str) -> str:
    """A name for the present content of a table: it changes with the path,
    size or modification time of any of its files. No file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    mark = F.xxhash64("path", "length", "modificationTime")
    return files.agg(F.hex(F.coalesce(F.bit_xor(mark), F.lit(0)))).first()[0].lower()


def resumable_run_dir(spark: SparkSession, name: str, input_path: str) -> str:
    """The folder of the run of job ``name`` over the present content of a table.

    Unlike ``new_run_dir``, a later application that shares the output or
    checkpoint folder gets the same path, so it can go on where a stopped run
    ended. New input content gets a new folder.
    """
    shared = spark.conf.get(OUTPUT_CONF, None) or _configured_checkpoint_dir(spark)
    root = f"{shared.rstrip('/')}/tillsight-runs" if shared else output_root(spark)
    return f"{root}/{name}-{input_version(spark, input_path)}"


def materialize(df, name: str):
    """Write ``df`` as a Parquet table in the shared checkpoint folder and
    return it read back.

    This cuts the lineage like a checkpoint, and the columnar copy lets
    later readers prune columns and push filters into the scan.
    """
    spark = df.sparkSession
    path = f"{scratch_dir(spark).rstrip('/')}/tillsight-tables/{name}-{uuid.uuid4().hex[:12]}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def local_session(
    app: str = "tillsight",
    cores: int | str = "*",
    shuffle_partitions: int = 8,
    driver_memory: str = "8g",
) -> SparkSession:
    """A local session configured for the jobs: AQE on, UI off, UTC clock."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if os.environ.get("SPARK_LOCAL_DIRS") is None:
        builder = builder.config("spark.local.dir", tempfile.gettempdir())
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
