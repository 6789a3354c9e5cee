"""CSV files with a header line: inferred-type scans and schema-typed reads.

Spark's CSV reader takes column names from a header only for files that share it. ``scan_mixed_headers``
reads files whose columns differ in order, spelling or number, all in one pass: it puts each file's values
under the names of its own header and lets Spark infer the types of the columns that this gives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incomelens.sources.locations import checkpoint, work_folder

_EDGE = r"(?U)^[\s\x{FEFF}\x{A0}]+|[\s\x{FEFF}\x{A0}]+$"
_STANDARD_QUOTES = {"escape": '"'}


def scan_csv_inferred(spark: SparkSession, path: str, schema: T.StructType | None = None, **options: str) -> DataFrame:
    """Read CSV with names from the header; types inferred from the values unless ``schema`` is given.

    Inference costs an extra pass over the files; passing the schema avoids it.
    """
    reader = spark.read.options(header=True, **options)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def _names(cells: Column) -> Column:
    """Header names trimmed (byte-order mark and no-break space included) and lower-cased, each once.

    As in Spark's reader, an empty name becomes ``_c`` and its place, and a repeated one gets its place appended.
    """
    trimmed = F.transform(cells, lambda c: F.lower(F.regexp_replace(c, _EDGE, "")))
    named = F.transform(trimmed, lambda c, i: F.when(F.length(c) > 0, c).otherwise(F.concat(F.lit("_c"), i)))
    repeated = lambda c: F.size(F.filter(named, lambda other: other == c)) > 1
    return F.transform(named, lambda c, i: F.when(repeated(c), F.concat(c, i)).otherwise(c))


def scan_mixed_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of all CSV files under ``folder``, by column name, with types inferred from all values of a column.

    Each file has a header of its own. A column that a file lacks is null in its rows. Partition columns of the
    folder are kept. Time grows with the lines and files, not with the number of different headers.
    """
    text = spark.read.text(folder)
    partitions = [c for c in text.columns if c != "value"]
    lines = checkpoint(
        text.where(F.length(F.trim("value")) > 0).select(
            *partitions,
            F.col("value").alias("_line"),
            F.col("_metadata.file_path").alias("_file"),
            F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row")).alias("_place"),
        )
    )
    headers = lines.groupBy("_file").agg(F.min(F.struct("_place", "_line")).alias("_first"))
    headers = checkpoint(headers.select("_file", F.col("_first._place").alias("_start"), F.col("_first._line").alias("_header")))
    width = headers.agg(F.max(F.size(F.split("_header", ",")))).first()[0]
    if width is None:
        return spark.createDataFrame([], T.StructType([]))

    def cells(line: str) -> Column:
        parsed = F.from_csv(line, ", ".join(f"c{i} string" for i in range(width)))
        return F.array(*[parsed[f"c{i}"] for i in range(width)])

    own_width = F.size(F.split("_header", ","))
    headers = checkpoint(headers.select("_file", "_start", _names(F.slice(cells("_header"), 1, own_width)).alias("_names")))
    names = [r[0] for r in headers.select(F.explode("_names").alias("name")).distinct().orderBy("name").collect()]
    rows = lines.join(headers, "_file").where(F.col("_place") != F.col("_start"))
    rows = rows.select(*partitions, "_names", cells("_line").alias("_cells"))
    by_name = [F.get("_cells", (F.array_position("_names", F.lit(n)) - 1).cast("int")).alias(n) for n in names]
    aligned = work_folder(spark, "aligned-csv")
    rows.select(*by_name, *[c for c in partitions if c not in names]).write.options(
        header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, **_STANDARD_QUOTES
    ).csv(aligned)
    return scan_csv_inferred(spark, aligned, **_STANDARD_QUOTES)
