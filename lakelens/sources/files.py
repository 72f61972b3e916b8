"""File formats: CSV, JSON and Parquet scans and sinks.

Declared schemas are preferred over inference (inference costs an extra pass
over the data). Multi-line CSV and whole-file JSON cannot be split, so each
file is one task; they are for outside files, while the lake itself stores
splittable JSON Lines and Parquet."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_csv_header(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """CSV with a header line; every column is a string."""
    return spark.read.csv(path, header=True)


def scan_csv_infer(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """CSV with a header and column types inferred (an extra pass)."""
    return spark.read.csv(path, header=True, inferSchema=True)


def scan_csv_schema(spark: SparkSession, path: str | Sequence[str], schema: T.StructType | str) -> DataFrame:
    """CSV bound to a declared schema by position. A cell that does not fit
    its type (``850000.0`` for an INT) becomes NULL and the row survives."""
    return spark.read.schema(schema).csv(path, header=True, mode="PERMISSIVE")


def scan_csv_quoted(spark: SparkSession, path: str | Sequence[str], schema: T.StructType | str | None = None,
                    multiline: bool = True) -> DataFrame:
    """CSV whose cells may hold commas, newlines and doubled quotes."""
    reader = spark.read.option("header", True).option("quote", '"').option("escape", '"') \
        .option("multiLine", multiline)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def scan_json_lines(spark: SparkSession, path: str | Sequence[str], schema: T.StructType | str) -> DataFrame:
    """JSON Lines with a declared schema; a value of another JSON type (a
    quoted number read as DOUBLE) becomes NULL."""
    return spark.read.schema(schema).json(path)


def scan_json_multiline(spark: SparkSession, path: str | Sequence[str],
                        schema: T.StructType | str | None = None) -> DataFrame:
    """Whole-file JSON; a top-level array gives one row per element."""
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_parquet(spark: SparkSession, path: str | Sequence[str], schema: T.StructType | str | None = None) -> DataFrame:
    """Parquet with its embedded schema, or a declared one (a type that does
    not match the files fails when read)."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*([path] if isinstance(path, str) else path))


# CSV copies keep outer spaces, line breaks and quotes, and tell empty text from NULL.
EXACT_CSV = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"',
             "nullValue": "\\N"}


def _text_columns(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    return df.select(*[change(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, T.StringType)
                       else F.col(f"`{f.name}`") for f in df.schema.fields])


def _mark_null_lookalikes(df: DataFrame) -> DataFrame:
    """Put a backslash before texts that would read as NULL, or as such a marked text."""
    return _text_columns(df, lambda c: F.when(c.rlike(r"^\\+N$"), F.concat(F.lit("\\"), c)).otherwise(c))


def _restore_null_lookalikes(df: DataFrame) -> DataFrame:
    return _text_columns(df, lambda c: F.when(c.rlike(r"^\\{2,}N$"), F.substr(c, F.lit(2))).otherwise(c))


def scan_editions(spark: SparkSession, pattern: str, schema: T.StructType | str | None = None,
                  edition_regex: str = r"_(\d+)\.csv$", exact: bool = False) -> DataFrame:
    """Read one CSV file per edition (``players_15.csv`` ... ``players_22.csv``)
    as one table with an ``edition`` column taken from each row's file name.

    Columns are matched by each file's own header, whatever their order; a column that a
    file lacks is NULL there, and one outside the schema is left out. Cells may hold commas,
    line breaks and doubled quotes. ``exact`` reads files in the form that
    :func:`write_table` gives them, where empty text and NULL differ. Files are few, so
    their headers are read one by one; those with equal headers are one scan."""
    options = {**EXACT_CSV, "multiLine": True} if exact else {"header": True, "escape": '"', "multiLine": True}
    reader = spark.read.options(**options)
    by_header: dict[tuple[str, ...], list[str]] = {}
    for file in spark.read.format("binaryFile").load(pattern).select("path").collect():
        by_header.setdefault(tuple(reader.csv(file.path).columns), []).append(file.path)
    declared = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    if declared is None:
        names = list(dict.fromkeys(name for header in by_header for name in header))
        declared = T.StructType([T.StructField(name, T.StringType()) for name in names])
    types = {f.name: f.dataType for f in declared.fields}
    edition = F.regexp_extract(F.col("_metadata.file_name"), edition_regex, 1).cast("int").alias("edition")
    whole = spark.createDataFrame([], T.StructType([*declared.fields, T.StructField("edition", T.IntegerType())]))
    for header, files in by_header.items():
        bound = T.StructType([T.StructField(name, types.get(name, T.StringType())) for name in header])
        part = reader.schema(bound).csv(files).select(*[f"`{name}`" for name in header if name in types], edition)
        whole = whole.unionByName(part, allowMissingColumns=True)
    return _restore_null_lookalikes(whole) if exact else whole


def write_table(df: DataFrame, path: str, fmt: str, overwrite: bool = False) -> None:
    """Write ``df`` as ``csv`` (with a header), ``json`` (JSON Lines) or
    ``parquet``. Fails if ``path`` exists unless ``overwrite`` is set, in
    which case the old copy is replaced."""
    writer = df.write.mode("overwrite" if overwrite else "errorifexists")
    if fmt == "csv":
        writer = _mark_null_lookalikes(df).write.mode("overwrite" if overwrite else "errorifexists").options(**EXACT_CSV)
    writer.format(fmt).save(path)


def read_table_copy(spark: SparkSession, path: str, fmt: str, schema: T.StructType | str) -> DataFrame:
    """Read back a copy written by :func:`write_table` with a declared schema."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return _restore_null_lookalikes(reader.options(**EXACT_CSV, multiLine=True).csv(path))
    return reader.format(fmt).load(path)


def convert(df: DataFrame, dst: str, formats: Sequence[str] = ("csv", "json", "parquet"),
            overwrite: bool = False) -> dict[str, str]:
    """Write one copy of ``df`` per format under ``dst``; returns the paths."""
    paths = {fmt: f"{dst.rstrip('/')}/{fmt}" for fmt in formats}
    for fmt, path in paths.items():
        write_table(df, path, fmt, overwrite)
    return paths
