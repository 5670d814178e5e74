"""Writers for Parquet tables: modes, partitioning, file sizing, codecs and safe overwrites."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakeshore.sources.tables import declare_schema

CODECS = ("zstd", "snappy")


def spread(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Bring rows of equal ``columns`` together, but split a value that holds many rows over several tasks."""
    return df.hint("rebalance", *[F.col(c) for c in columns])


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: Sequence[str] = (),
                max_rows_per_file: int | None = None, file_count: int | None = None,
                compression: str | None = None, **options: str) -> None:
    """Write ``df`` as Parquet at ``path``.

    ``file_count`` round-robins the rows into exactly that many files (when there are at least as
    many rows); ``max_rows_per_file`` caps each file, splitting large tasks into several files.
    With ``partition_by`` the rows are first clustered on the partition columns so each task writes
    to few folders instead of every task writing a small file into every folder.
    """
    if max_rows_per_file is not None and max_rows_per_file <= 0:
        raise ValueError("max_rows_per_file must be positive")
    if file_count is not None:
        if file_count <= 0:
            raise ValueError("file_count must be positive")
        df = df.repartition(file_count)
    elif partition_by:
        df = spread(df, partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_rows_per_file is not None:
        writer = writer.option("maxRecordsPerFile", str(max_rows_per_file))
    if compression is not None:
        writer = writer.option("compression", compression)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.parquet(path)
    if mode != "append" and any(isinstance(df.schema[c].dataType, StringType) for c in partition_by):
        declare_schema(df.sparkSession, path, df.schema)


def write_compressed(df: DataFrame, path: str, codec: str = "zstd", **kwargs) -> None:
    """Write with every column chunk compressed by ``codec`` (zstd or snappy)."""
    if codec not in CODECS:
        raise ValueError(f"unsupported codec {codec!r}; use one of {CODECS}")
    write_table(df, path, compression=codec, **kwargs)

