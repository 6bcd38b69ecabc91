"""Session settings the operators rely on.

Log times are zone-less UTC values (``TIMESTAMP_NTZ``). Spark converts between ``TIMESTAMP_NTZ`` and
``TIMESTAMP`` through the session time zone, so every job runs with ``spark.sql.session.timeZone``
set to UTC. Jobs that stage data (provider attempts, streams, connected components) write it under
the shared folder named by ``spark.checkpoint.dir``, never to a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC_NAMES = {"UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00", "Universal", "Zulu"}


def use_utc(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC, which every job in this package requires."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def require_utc(spark: SparkSession) -> None:
    """Refuse to build a time-zone dependent plan in a session that is not on UTC."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    if zone not in UTC_NAMES:
        raise ValueError(
            f"spark.sql.session.timeZone is {zone!r}; log times are UTC, so set it to 'UTC' "
            "(promptledger.session.use_utc does this)"
        )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    It comes from ``spark.checkpoint.dir`` (or an earlier ``setCheckpointDir``). Only in local
    mode, where every task runs on this machine, is a fresh local folder set when none is given.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; staging needs a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="promptledger-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def ship_code() -> None:
    """Pickle this package's functions by value, so Python workers need not have it installed.

    Executors run the vectorised helpers and provider calls of this package; sending the code with
    each task keeps a job independent of how the cluster's Python environment was built.
    """
    from pyspark import cloudpickle

    import promptledger

    try:
        cloudpickle.register_pickle_by_value(promptledger)
    except ValueError:
        pass


def prepare_session(spark: SparkSession) -> SparkSession:
    """What every job needs before it builds a plan: a UTC session and code shipped by value."""
    use_utc(spark)
    ship_code()
    return spark
