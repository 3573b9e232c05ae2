"""The shared folder where jobs write their tables.

On a cluster, written tables must land on storage that every executor sees.
The folder is taken from the session's ``spark.checkpoint.dir`` (or the
SparkContext's checkpoint directory). Only a local-mode session with neither
set gets a fresh temporary folder, which is then also made its checkpoint
directory.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import SparkSession

WORK_SUBDIR = "pedalytics"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="pedalytics-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def feed_id(source: str) -> str:
    """A short, stable folder name for the raw-table folder ``source``.

    Tables derived from different feeds land in different folders, so a job
    that merges into its previous output (the customer dimension and history)
    only ever merges versions of its own feed.
    """
    norm = source.rstrip("/")
    if "://" not in norm:
        norm = os.path.abspath(norm)
    label = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(norm))[:40] or "feed"
    return f"{label}-{hashlib.sha1(norm.encode()).hexdigest()[:10]}"


def table_path(spark: SparkSession, name: str, root: str | None = None,
               source: str | None = None) -> str:
    """Location of a written table: ``<root or shared folder>/pedalytics[/<feed>]/<name>``.

    With ``source`` (the folder of raw tables the job reads), the table is kept
    in a folder of its own for that feed; see :func:`feed_id`.
    """
    base = root if root is not None else shared_dir(spark)
    parts = [WORK_SUBDIR] + ([feed_id(source)] if source is not None else []) + [name]
    if "://" in base:
        return "/".join([base.rstrip("/")] + parts)
    return os.path.join(base, *parts)
