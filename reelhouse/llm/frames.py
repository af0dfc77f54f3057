"""Small steps shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed(df: DataFrame, **more: Column) -> DataFrame:
    """All columns of `df` in one column `row`, beside new ones, so that names can't clash."""
    return df.select(F.struct(*[df[c] for c in df.columns]).alias("row"), *[c.alias(n) for n, c in more.items()])


def unpacked(df: DataFrame, *more: str) -> DataFrame:
    """The reverse of `packed`, with some of the columns beside `row`; those replace old columns of the same name."""
    names = [f.name for f in df.schema["row"].dataType.fields]
    return df.select(*[F.col("row")[n].alias(n) for n in names if n not in more], *more)


def fold(column: str, modulus: int) -> Column:
    """CRC-32 of an id's decimal text modulo `modulus`: a split that any system can repeat."""
    return F.crc32(F.col(column).cast("string")) % modulus
