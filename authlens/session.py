"""Session helpers: where jobs keep durable intermediate and output data.

Jobs that cut lineage or write outputs keep them under the cluster's
shared checkpoint folder (``spark.checkpoint.dir``), which every executor
can reach and which survives the loss of any executor.  The setting is
read from the session.  Only a local-mode session with no such setting
gets a private folder, created here, so tests and laptops work unchanged.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one up in local mode only."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="authlens-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def output_dir(spark: SparkSession, name: str) -> str:
    """Stable output folder for job ``name`` under the shared checkpoint folder.

    Writers replace its contents on every run.
    """
    return _join(checkpoint_root(spark), "authlens-output", name)


def scratch_dir(spark: SparkSession, name: str) -> str:
    """Fresh, unique folder for one run of job ``name`` (state, staging)."""
    return _join(checkpoint_root(spark), "authlens-work", f"{name}-{uuid.uuid4().hex[:12]}")


def _join(root: str, *parts: str) -> str:
    if "://" in root:
        return "/".join([root.rstrip("/"), *parts])
    return os.path.join(root, *parts)


class Steps:
    """Results of a job's steps, written to the shared folder and read back.

    ``drop`` deletes the named results, ``drop_older`` all that this job wrote
    before its latest one, so disk use does not add up over the steps.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name, self.made = spark, name, []

    def write(self, df: DataFrame) -> DataFrame:
        path = scratch_dir(self.spark, self.name)
        df.write.parquet(path)
        result = self.spark.read.schema(df.schema).parquet(path)
        self.made.append((path, result))
        return result

    def drop(self, *results: DataFrame) -> None:
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        for path, result in self.made:
            if any(result is r for r in results):
                old = jvm.org.apache.hadoop.fs.Path(path)
                old.getFileSystem(conf).delete(old, True)
        self.made = [m for m in self.made if not any(m[1] is r for r in results)]

    def drop_older(self) -> None:
        self.drop(*(result for _, result in self.made[:-1]))


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under a fresh shared folder and return it read back.

    Cuts lineage: later reads (and retries after a lost executor) start
    from the durable files instead of recomputing the plan.  One pass, in
    columnar form, unlike an RDD checkpoint which recomputes its input.
    """
    return Steps(df.sparkSession, name).write(df)
