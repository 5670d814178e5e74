"""Reading and storing tables for the operations of this package."""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshore.session import scratch_path, table_path

#: White space that parts words, as a Java character class.
SPACE_CLASS = r"[ \t-\r]"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's documents; Python workers may then import this package from where the driver did."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))
    return spark.read.parquet(table_path(folder, "documents"))


def without(frame: DataFrame, *names: str) -> DataFrame:
    """The frame without columns of these names in any case; results are added under them."""
    taken = {n.lower() for n in names}
    return frame.select(*[F.col(f"`{c}`") for c in frame.columns if c.lower() not in taken])


def free_name(frame: DataFrame, name: str) -> str:
    """The name, or one made from it that no column has."""
    taken = " ".join(frame.columns).lower()
    while name in taken:
        name += "_"
    return name


def added(frame: DataFrame, **types: str) -> StructType:
    """The frame's schema with columns of these types at its end."""
    extra = StructType.fromDDL(", ".join(f"{n} {t}" for n, t in types.items()))
    return StructType(frame.schema.fields + extra.fields)


def stored(frame: DataFrame, label: str, **options: str) -> DataFrame:
    """Write the frame once to the shared checkpoint folder and read it back.

    What follows reads the files, so a lost executor costs no earlier stage."""
    spark = frame.sparkSession
    path = scratch_path(spark, label)
    frame.write.options(**options).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def text_size(column: str = "text") -> Column:
    """UTF-8 bytes; 0 for null."""
    return F.coalesce(F.octet_length(column), F.lit(0)).cast("long")


def as_bytes(setting: str) -> int:
    """Bytes of a size setting such as ``64MB``, ``8m`` or ``1048576``."""
    number, unit = re.fullmatch(r"(\d+)\s*([a-z]?)[a-z]*", setting.strip().lower()).groups()
    return int(number) << 10 * " kmgtp".index(unit if unit not in ("", "b") else " ")
