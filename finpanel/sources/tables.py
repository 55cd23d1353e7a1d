"""Readers for the input tables, with declared schemas and boundary casts.

Only the requested columns are read, so Parquet column pruning and
predicate pushdown reach the scan.  Each double column passes through
NaN -> NULL at the boundary: NaN counts as missing everywhere in the method.
A requested column missing from the source is an error, never a silent NULL.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from finpanel.sources.schemas import INPUT_SCHEMAS


class MissingColumnError(ValueError):
    """A declared input column is absent from the source."""


def table_path(folder: str, name: str) -> str:
    """Location of input table `name` inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType, columns: Iterable[str] | None = None,
            source: str = "input", keep: Iterable[str] = ()) -> DataFrame:
    """Select `columns` of `df` in declared order, cast to the declared types.

    Casts are added only where the physical type differs, so filters on
    unchanged columns still push down to the scan.  NaN in double columns
    becomes NULL.  Columns named in `keep` follow unchanged.
    """
    wanted = list(columns) if columns is not None else schema.fieldNames()
    declared = {f.name: f.dataType for f in schema.fields}
    actual = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in wanted if c not in actual]
    if missing:
        raise MissingColumnError(f"{source}: missing declared column(s) {missing}")
    exprs = []
    for name in wanted:
        dtype = declared.get(name, actual[name])
        col = f"`{name}`" if actual[name] == dtype else f"CAST(`{name}` AS {dtype.simpleString()})"
        if isinstance(dtype, T.DoubleType):
            col = f"nanvl({col}, CAST(NULL AS DOUBLE))"
        exprs.append(f"{col} AS `{name}`")
    return df.selectExpr(*exprs, *[f"`{k}`" for k in keep])


_PHYSICAL_SCHEMAS: dict[tuple, T.StructType] = {}


def _physical_schema(spark: SparkSession, path: str) -> T.StructType:
    """The file schema of a Parquet path, inferred once per version of the path.

    Inference reads file footers; a known schema lets later reads of the
    same, unchanged path skip it.  A path whose modification time or size
    changed is inferred again.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    status = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p)
    key = (spark.sparkContext.applicationId, str(status.getPath()), status.getModificationTime(), status.getLen())
    schema = _PHYSICAL_SCHEMAS.get(key)
    if schema is None:
        schema = spark.read.parquet(path).schema
        _PHYSICAL_SCHEMAS[key] = schema
    return schema


def read_table(spark: SparkSession, path: str, name: str,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Read input table `name` (a key of INPUT_SCHEMAS) from a Parquet path."""
    schema = INPUT_SCHEMAS[name]
    raw = spark.read.schema(_physical_schema(spark, path)).parquet(path)
    return conform(raw, schema, columns, source=name)


def read_input(spark: SparkSession, folder: str, name: str,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Read input table `name` from a folder holding `<name>.parquet`."""
    return read_table(spark, table_path(folder, name), name, columns)
