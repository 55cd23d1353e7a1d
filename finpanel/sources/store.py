"""Saving and reloading the panels.

Panels are Parquet tables.  The firm panel is partitioned by fiscal year so
that readers of a year range prune whole folders.

A saved panel is a folder of numbered versions (`v000001-<token>`, ...).
Saving again writes a complete new version, and readers take the highest
committed one (the `_SUCCESS` marker of Spark's commit protocol).  So a new
run replaces what readers see at once, a stop part-way leaves the previous
version in place, and a rerun puts one complete copy in front of it.  Nothing
is deleted, since running jobs may still read an earlier version; retiring old
versions is left to whoever owns the folder.

Default output folders live under the shared folder that the cluster names
in `spark.checkpoint.dir` (or `finpanel.output.dir` when set), never in a
machine-local temporary folder.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finpanel.sources.schemas import FIRM_PANEL, INDUSTRY_PANEL


class PanelMissingError(FileNotFoundError):
    """A saved panel is absent or incomplete."""


def shared_root(spark: SparkSession) -> str:
    """Shared folder for outputs: `finpanel.output.dir`, else `spark.checkpoint.dir`.

    Both are settings, so a later application finds what an earlier one saved.
    """
    root = spark.conf.get("finpanel.output.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("no shared output folder: set spark.checkpoint.dir or finpanel.output.dir")
    return root.rstrip("/")


def default_output_dir(spark: SparkSession, name: str) -> str:
    """Folder for a named job's outputs inside the shared folder."""
    return f"{shared_root(spark)}/finpanel/{name}"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder no earlier run used, for one run of a named job."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{default_output_dir(spark, name)}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when `path` holds a committed Spark write (its `_SUCCESS` marker exists)."""
    fs, p = _fs_path(spark, path.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(p))


def require_complete(spark: SparkSession, path: str, what: str) -> None:
    if not is_complete(spark, path):
        raise PanelMissingError(f"{what} not found (or incomplete) at {path}")


def write_firm_panel(panel: DataFrame, path: str) -> None:
    """Write the firm panel partitioned by fyear to a new folder."""
    panel.write.mode("errorifexists").partitionBy("fyear").parquet(path)


def write_industry_panel(panel: DataFrame, path: str) -> None:
    """Write the industry panel to a new folder."""
    panel.write.mode("errorifexists").parquet(path)


def _read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_firm_panel(spark: SparkSession, path: str) -> DataFrame:
    """Reload a saved firm panel with its declared schema and column order."""
    require_complete(spark, path, "firm panel")
    return _read_declared(spark, path, FIRM_PANEL)


def read_industry_panel(spark: SparkSession, path: str) -> DataFrame:
    """Reload a saved industry panel with its declared schema and column order."""
    require_complete(spark, path, "industry panel")
    return _read_declared(spark, path, INDUSTRY_PANEL)


# ---------------------------------------------------------------- versions

_VERSION = re.compile(r"^v(\d{6,})-[0-9a-f]+$")


def _list_dirs(spark: SparkSession, root: str) -> list[str]:
    fs, p = _fs_path(spark, root)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def committed_versions(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """(number, path) of every complete version under `root`, oldest first."""
    out = []
    for name in _list_dirs(spark, root):
        m = _VERSION.match(name)
        path = f"{root.rstrip('/')}/{name}"
        if m and is_complete(spark, path):
            out.append((int(m.group(1)), path))
    return sorted(out)


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the highest committed version, or None."""
    versions = committed_versions(spark, root)
    return versions[-1][1] if versions else None


def next_version_path(spark: SparkSession, root: str) -> str:
    versions = committed_versions(spark, root)
    number = versions[-1][0] + 1 if versions else 1
    return f"{root.rstrip('/')}/v{number:06d}-{uuid.uuid4().hex[:8]}"


def save_firm_version(spark: SparkSession, root: str, panel: DataFrame) -> str:
    """Save the firm panel as the new current version under `root`; returns its path."""
    path = next_version_path(spark, root)
    write_firm_panel(panel, path)
    return path


def save_industry_version(spark: SparkSession, root: str, panel: DataFrame) -> str:
    """Save the industry panel as the new current version under `root`; returns its path."""
    path = next_version_path(spark, root)
    write_industry_panel(panel, path)
    return path


def require_current(spark: SparkSession, root: str, what: str) -> str:
    """Path of the current version; fails when there is none."""
    path = current_version(spark, root)
    if path is None:
        raise PanelMissingError(f"no committed {what} under {root}")
    return path


def read_current_firm_panel(spark: SparkSession, root: str) -> DataFrame:
    return read_firm_panel(spark, require_current(spark, root, "firm panel"))


def read_current_industry_panel(spark: SparkSession, root: str) -> DataFrame:
    return read_industry_panel(spark, require_current(spark, root, "industry panel"))


# ---------------------------------------------------------------- intermediate tables

def stored(table: DataFrame, name: str) -> DataFrame:
    """`table`, computed once into a new run folder of the job `name` and read back."""
    spark = table.sparkSession
    path = new_run_dir(spark, name)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
