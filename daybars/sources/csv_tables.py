"""Read and write merged quotes, membership lists and reports as quoted UTF-8 CSV."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.types import StringType, StructField, StructType

from daybars.schemas import BAR_FIELDS
from daybars.sources import formats
from daybars.sources.filesystem import Location
from daybars.sources.tables import missing_input_error

# Use RFC 4180 quoting and preserve whitespace. Multiline CSV files are not splittable,
# so cap the number of records per output file.
COMMON_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
WRITE_OPTIONS = {**COMMON_OPTIONS, "lineSep": "\n", "maxRecordsPerFile": 1_000_000}

# An unquoted empty field is null, and a quoted one is an empty string. The reader only distinguishes
# them when nullValue is non-empty, so set it to a Unicode noncharacter.
READ_OPTIONS = {
    **COMMON_OPTIONS,
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "nullValue": "\uffff",
}

# Files exchanged with other tools do not distinguish nulls from empty strings.
UNQUOTED_EMPTY_OPTIONS = {"emptyValue": "", "nullValue": ""}

# Accepted header aliases per column. The first is used on write, and "" is the unnamed index column.
MERGED_QUOTE_HEADERS = {
    "quote_id": ("",),
    "trade_date": (formats.MERGED_DATE_HEADER,),
    "symbol": (formats.MERGED_SYMBOL_HEADER, formats.SHARD_SYMBOL_HEADER),
    **{name: (formats.FIELD_HEADERS[name],) for name in BAR_FIELDS},
}


def write_csv(rows: DataFrame, path: str, **options: object) -> None:
    """Write CSV part files to a new directory, preserving row order. Empty input produces a header-only file."""
    rows.write.options(**(WRITE_OPTIONS | options)).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, **options: object
) -> DataFrame:
    """Read CSV files with ``schema``, failing on a header mismatch or malformed record."""
    return spark.read.options(**(READ_OPTIONS | options)).schema(schema).csv(path)


def read_by_header(
    spark: SparkSession,
    path: str,
    header_aliases: Mapping[str, Sequence[str]],
    line_breaks: bool,
) -> DataFrame:
    """Read typed columns by header name, regardless of order, and ignore extra columns.

    ``path`` is a single file or a directory of part files with the same header. ``line_breaks`` allows
    newlines in quoted fields, but prevents Spark from splitting a file across tasks.
    """
    if not Location(spark, path).exists():
        raise missing_input_error(path)
    file_headers = _read_header(spark, path)
    columns = []
    for name, aliases in header_aliases.items():
        position = next(
            (index for index, header in enumerate(file_headers) if header in aliases),
            None,
        )
        if position is None:
            raise ValueError(
                f"{path} has no column for {name}: expected one of {aliases} in {file_headers}"
            )
        columns.append(formats.parse_cell(col(f"cell_{position}"), name).alias(name))
    string_schema = StructType(
        [StructField(header, StringType()) for header in file_headers]
    )
    raw_df = read_csv(
        spark, path, string_schema, multiLine=line_breaks, **UNQUOTED_EMPTY_OPTIONS
    )
    return raw_df.toDF(*(f"cell_{index}" for index in range(len(file_headers)))).select(
        columns
    )


def write_merged_quotes(quotes_df: DataFrame, path: str) -> None:
    """Write quotes in the merged CSV format: row ID, date, symbol and bar fields."""
    output_df = quotes_df.withColumn("limit_flag", col("limit_flag").cast("double"))
    if "quote_id" not in output_df.columns:
        output_df = output_df.withColumn("quote_id", monotonically_increasing_id())
    columns = (
        col(name).alias(aliases[0]) for name, aliases in MERGED_QUOTE_HEADERS.items()
    )
    write_csv(output_df.select(*columns), path, **UNQUOTED_EMPTY_OPTIONS)


def read_merged_quotes(
    spark: SparkSession, path: str, line_breaks: bool = False
) -> DataFrame:
    """Read every merged CSV record as a typed row. Empty strings and non-finite numbers become null."""
    quotes_df = read_by_header(spark, path, MERGED_QUOTE_HEADERS, line_breaks)
    return quotes_df.select("quote_id", "symbol", "trade_date", *BAR_FIELDS)


def write_member_list(members_df: DataFrame, path: str) -> None:
    """Write a membership list as CSV, with unique row IDs in an unnamed first column."""
    columns = (
        col(name).alias(header) for name, header in formats.MEMBER_HEADERS.items()
    )
    write_csv(
        members_df.select(monotonically_increasing_id().alias(""), *columns),
        path,
        **UNQUOTED_EMPTY_OPTIONS,
    )


def read_member_list(spark: SparkSession, path: str) -> DataFrame:
    """Read ``symbol``, ``sec_name`` and ``sector`` from a membership CSV, leaving the text unchanged."""
    header_aliases = {
        name: (header,) for name, header in formats.MEMBER_HEADERS.items()
    }
    return read_by_header(spark, path, header_aliases, line_breaks=True)


def _read_header(spark: SparkSession, path: str) -> list[str]:
    # Spark renames an unnamed column to _c<position>, but validates each file against its raw header.
    names = spark.read.options(**COMMON_OPTIONS).csv(path).columns
    return ["" if name == f"_c{index}" else name for index, name in enumerate(names)]
