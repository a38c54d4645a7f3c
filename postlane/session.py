"""Where jobs keep their state: checkpoints, topic folders and tables.

Stream checkpoints and written tables must live on storage every executor and
a restarted driver can reach.  The cluster names that folder in
``spark.checkpoint.dir``; jobs read it from the session.  Only a local session
that leaves it unset (a laptop or a test) gets a fresh local folder.
"""

import tempfile
import uuid

from pyspark.sql import SparkSession


def state_root(spark: SparkSession) -> str:
    """The shared state folder of this session; a local session may leave it unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="postlane-state-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of a job, under the shared state root."""
    return f"{state_root(spark)}/postlane/{job}-{uuid.uuid4().hex[:12]}"
