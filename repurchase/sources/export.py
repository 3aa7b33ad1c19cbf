"""Read and parse CSV export files: UTF-8, with a header and one invoice line per line of text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repurchase import schemas, storage
from repurchase.errors import UnreadableInputError
from repurchase.functions.rows import is_finite
from repurchase.session import repartition_small_scan

# The first line of every export file.
HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)

SKIPPED, VALID = "skipped", "valid"
PARSE_ERRORS = BAD_SHAPE, BAD_QUANTITY, BAD_PRICE = (
    "bad_shape",
    "bad_quantity",
    "bad_price",
)

_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_RECORD_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(schemas.PAYLOAD) - 1}}}\z"
)
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+) *\z"


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read all files at `path` as (file_name, line_text) rows. Large files are split across tasks."""
    if not storage.glob_paths(spark, path):
        raise UnreadableInputError(f"No export files at {path}.")
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    text = F.col("value")
    text_without_cr = F.when(
        text.endswith("\r"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    return lines.select(
        F.col("_metadata.file_name").alias("file_name"),
        text_without_cr.alias("line_text"),
    )


def restore_export_files(lines: DataFrame, output_dir: str) -> str:
    """Write archived export lines, including headers, to text files in a new directory and return its path."""
    repartition_small_scan(lines.select("line_text")).write.text(output_dir)
    return output_dir


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into `file_name`, `verdict` and the `schemas.PAYLOAD` fields (meaningful only for valid lines)."""
    text = F.col("line_text")
    # The explode blocks predicate pushdown, so downstream filters do not re-evaluate the split.
    split_df = lines.select(
        "file_name",
        "line_text",
        F.explode(F.array(_split_record(text))).alias("fields"),
    )
    raw_fields = {
        name: F.nullif(F.get("fields", i), F.lit(""))
        for i, name in enumerate(schemas.PAYLOAD.names)
    }
    typed_df = split_df.withColumns(raw_fields).withColumns(
        {
            "has_price": F.col("unit_price").isNotNull(),
            "quantity": _parse_number("quantity", _INTEGER_PATTERN),
            "unit_price": _parse_number("unit_price", _DECIMAL_PATTERN),
        }
    )
    parse_status = (
        F.when(text.isin("", HEADER), SKIPPED)
        .when(~F.array_size("fields").eqNullSafe(len(schemas.PAYLOAD)), BAD_SHAPE)
        .when(F.col("quantity").isNull(), BAD_QUANTITY)
        .when(
            F.col("has_price") & ~is_finite(F.col("unit_price")).eqNullSafe(True),
            BAD_PRICE,
        )
        .otherwise(VALID)
    )
    return typed_df.select(
        "file_name", parse_status.alias("verdict"), *schemas.PAYLOAD.names
    )


def _split_record(text: Column) -> Column:
    """Split a CSV line into fields, or return null if it contains quotes and is malformed.

    Spark's CSV parser is unsuitable for validation: it silently repairs broken quotes and wrong field counts, and
    it treats U+FFFF as a line break, which corrupts the records that follow.
    """
    unquoted_fields = F.transform(
        F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")),
        _unquote,
    )
    return F.when(~text.contains('"'), F.split(text, ",")).when(
        text.rlike(_RECORD_PATTERN), unquoted_fields
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _parse_number(name: str, pattern: str) -> Column:
    """Cast a field to its declared type if it matches `pattern`. A cast alone would also accept "NaN" and "2.5f"."""
    return F.when(
        F.col(name).rlike(pattern), F.col(name).try_cast(schemas.PAYLOAD[name].dataType)
    )
