"""Parse and render CSV files of daily bars.

Files arrive as rows of ``file_name``, ``landed_at`` and ``csv_text``. Column order varies by file, but
Spark's CSV reader applies one order to a whole scan. Each file's header is therefore resolved to
column positions that are attached to its lines, so a single pass can parse any mix of layouts.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    array_position,
    bool_or,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    least,
    lit,
    posexplode,
    regexp_replace,
    replace,
    size,
    split,
    substring_index,
    transform,
    when,
)

from daybars.functions.dates import iso_date, parse_date
from daybars.functions.series import collect_time_series
from daybars.functions.values import optimizer_barrier
from daybars.schemas import BAR_FIELDS, BAR_KEY, COLUMN_TYPES, SHARD_RANGE
from daybars.sources import formats
from daybars.sources.scratch import Store

COLUMN_HEADERS = {"symbol": formats.SHARD_SYMBOL_HEADER, **formats.FIELD_HEADERS}
LINE_ERROR_STATUSES = ("bad_width", "bad_date", "no_symbol")
REJECT_SCHEMA = "file_name string, line_no int, raw_text string, reason string"
VALIDATION_RESULT_COLUMNS = ("file_name", "line_no", "status", "raw_text")
VALIDATION_RESULT_SCHEMA = (
    "file_name string, line_no int, status string, raw_text string"
)


@dataclass(frozen=True)
class BarFiles:
    """A set of bar files, split into ``lines`` that each have a validation ``status``.

    A line's status is ``header``, ``good`` or one of ``LINE_ERROR_STATUSES``. An unreadable file is a
    single row with a null line number and the status ``bad_name``, ``empty`` or ``bad_header``.
    Valid lines have typed fields; rejected lines and files retain their ``raw_text``.
    """

    lines: DataFrame

    @classmethod
    def shards(cls, *file_sets: DataFrame) -> Self:
        """Parse shards named ``symbol_date_date.csv``, which need a symbol column and all bar fields."""
        shard_files = reduce(
            DataFrame.unionByName, map(with_shard_range, file_sets)
        ).drop("symbol")
        return cls(
            _split_lines(
                shard_files, col("shard_end").isNotNull(), ("symbol", *BAR_FIELDS)
            )
        )

    @classmethod
    def per_symbol(cls, files: DataFrame) -> Self:
        """Parse files with all bar fields. The ``symbol`` column of ``files`` overrides any symbol in the CSV."""
        return cls(_split_lines(files, lit(True), BAR_FIELDS))

    @classmethod
    def any_csv(cls, files: DataFrame) -> Self:
        """Parse any ``.csv`` file with a symbol column. Missing fields are null."""
        return cls(
            _split_lines(
                files, col("file_name").endswith(formats.CSV_SUFFIX), ("symbol",)
            )
        )

    def parse_once(self, store: Store, *columns: str) -> Self:
        """Materialize the lines so that downstream consumers do not each reparse the files.

        Only ``columns`` and the columns required by ``rejects`` and ``verdicts`` are retained.
        """
        selected_columns = dict.fromkeys((*VALIDATION_RESULT_COLUMNS, *columns))
        return type(self)(store(self.lines.select(*selected_columns)))

    def bars(
        self, *lineage_columns: str, fields: Sequence[str] = BAR_FIELDS
    ) -> DataFrame:
        """Return valid lines as typed bars, preceded by ``lineage_columns`` (``line_no`` or any file column)."""
        return self.lines.filter(col("status") == "good").select(
            *lineage_columns, *BAR_KEY, *fields
        )

    def findings(self, *lineage_columns: str) -> DataFrame:
        """Return all non-``good`` rows. Used as ``lines``, they preserve ``rejects`` and every file's verdict."""
        return self.lines.filter(col("status") != "good").select(
            *VALIDATION_RESULT_COLUMNS, *lineage_columns
        )

    def first_rows(self) -> DataFrame:
        """Return one row per file: its header, or its placeholder row if it is unreadable."""
        return self.lines.filter(col("line_no").isNull() | (col("line_no") == 1))

    def rejects(self) -> DataFrame:
        """Return unreadable files and invalid lines, with their raw text and rejection reason."""
        reason = col("status").alias("reason")
        return self.lines.filter(_is_rejected()).select(
            "file_name", "line_no", "raw_text", reason
        )

    def verdicts(self, by: str = "file_name") -> DataFrame:
        """Return each file's verdict (``ok`` or why it is unreadable) and, if readable, line counts by status."""
        status = col("status")
        is_readable = col("line_no").isNotNull()
        status_by_column = {
            "good_lines": "good",
            **{error: error for error in LINE_ERROR_STATUSES},
        }
        return self.lines.groupBy(
            by, when(is_readable, "ok").otherwise(status).alias("verdict")
        ).agg(
            *(
                F.sum(when(is_readable, (status == value).cast("int"))).alias(name)
                for name, value in status_by_column.items()
            )
        )


def with_shard_range(files: DataFrame) -> DataFrame:
    """Add ``symbol``, ``shard_start`` and ``shard_end`` from each file name. Invalid names get null dates.

    Files from a shard store already have these columns, even for symbols that cannot be parsed from a name.
    """
    if {*SHARD_RANGE} <= {*files.columns}:
        return files
    symbol, first_date, second_date = formats.parse_shard_name(col("file_name"))
    with_dates = files.select(
        "*", optimizer_barrier(symbol=symbol, first=first_date, second=second_date)
    )
    has_valid_dates = col("first").isNotNull() & col("second").isNotNull()
    return with_dates.withColumns(
        {
            "shard_start": when(has_valid_dates, least("first", "second")),
            "shard_end": when(has_valid_dates, greatest("first", "second")),
        }
    ).drop("first", "second")


def render_shards(bars: DataFrame) -> DataFrame:
    """Render one ``file_name`` and ``csv_text`` per ``symbol``, ``shard_start`` and ``shard_end``.

    ``bars`` has one row per symbol and day, so a shard's size is bounded by its date range. A range
    without bars is a single row with a null date, and produces a header-only shard.
    """
    symbol = col("symbol")
    status = col("trade_status")
    needs_escaping = (symbol == "") | concat_ws("", symbol, status).rlike(
        formats.CELL_BREAK_PATTERN
    )
    shards = bars.groupBy(*SHARD_RANGE).agg(
        F.filter(
            collect_time_series(*BAR_FIELDS), lambda bar: bar["trade_date"].isNotNull()
        ).alias("bars"),
        bool_or(needs_escaping).alias("escaped"),
    )
    escaped = col("escaped")

    def format_text(text: Column) -> Column:
        return when(escaped, formats.escape(text)).otherwise(text)

    def render_line(bar: Column) -> Column:
        values = (
            format_text(bar[name]) if name == "trade_status" else bar[name]
            for name in BAR_FIELDS
        )
        cells = (coalesce(value.cast("string"), lit("")) for value in values)
        return concat_ws(
            ",",
            iso_date(bar["trade_date"]),
            format_text(symbol),
            *cells,
            when(escaped, ""),
        )

    header_names = ["", *(COLUMN_HEADERS[name] for name in ("symbol", *BAR_FIELDS))]
    header = concat_ws(
        ",", lit(",".join(header_names)), when(escaped, formats.ESCAPED_HEADER)
    )
    return shards.select(
        *SHARD_RANGE,
        formats.build_shard_name(symbol, col("shard_start"), col("shard_end")).alias(
            "file_name"
        ),
        concat_ws("\n", header, transform("bars", render_line), lit("")).alias(
            "csv_text"
        ),
    )


def _split_lines(
    files: DataFrame, has_valid_name: Column, required_columns: Sequence[str]
) -> DataFrame:
    """Return one row per non-empty line of each readable file, and one row per unreadable file."""
    has_missing_column = (
        array_min(array(*map(_find_column_index, required_columns))) < 0
    )
    file_error = (
        when(~has_valid_name, "bad_name")
        .when(col("csv_text") == "", "empty")
        .when(has_missing_column | (col("header")[0] != ""), "bad_header")
    )
    validated_files = _with_header(files).withColumn("file_fault", file_error)

    is_readable = col("file_fault").isNull()
    raw_lines = when(is_readable, split("text", "\n")).otherwise(array("csv_text"))
    trade_date = parse_date(substring_index("line", ",", 1))
    lines = (
        validated_files.select("*", posexplode(raw_lines).alias("index", "line"))
        .filter(~is_readable | (col("line") != ""))
        .withColumn("line_no", when(is_readable, col("index") + 1))
        .drop("index", "header", "text", "csv_text")
        .select("*", optimizer_barrier(cells=split("line", ","), trade_date=trade_date))
    )

    status = (
        when(~is_readable, col("file_fault"))
        .when(col("line_no") == 1, "header")
        .when(size("cells") != col("width"), "bad_width")
        .when(col("trade_date").isNull(), "bad_date")
    )
    if "symbol" in required_columns:
        lines = lines.withColumn("symbol", _get_cell_text("symbol"))
        status = status.when(
            get("cells", _find_column_index("symbol")) == "", "no_symbol"
        )
    with_status = lines.select("*", optimizer_barrier(status=status.otherwise("good")))
    with_fields = with_status.select(
        "*",
        optimizer_barrier(
            **{name: _get_cell_text(name) for name in formats.FIELD_HEADERS}
        ),
    )
    typed_columns = {name: _parse_column(name) for name in formats.FIELD_HEADERS}
    return with_fields.withColumns(
        {**typed_columns, "raw_text": when(_is_rejected(), col("line"))}
    )


def _is_rejected() -> Column:
    return ~col("status").isin("header", "good")


def _with_header(files: DataFrame) -> DataFrame:
    """Add each file's ``text`` with LF line endings, its ``header`` cells, and the derived layout columns."""
    first_line = regexp_replace(
        substring_index("text", "\n", 1), rf"\A{formats.BYTE_ORDER_MARK}", ""
    )
    header = transform(
        split(first_line, ","),
        lambda cell: when(
            cell == formats.MERGED_SYMBOL_HEADER, COLUMN_HEADERS["symbol"]
        ).otherwise(cell),
    )
    positions = transform(
        lit([*COLUMN_HEADERS.values()]),
        lambda cell: array_position("header", cell).cast("int") - 1,
    )
    layout = optimizer_barrier(
        width=size("header"),
        positions=positions,
        escaped=array_contains("header", formats.ESCAPED_HEADER),
    )
    with_text = files.withColumn("text", replace("csv_text", lit("\r\n"), lit("\n")))
    return with_text.withColumn("header", header).select("*", layout)


# Cache these expressions: they are the same for all files and take hundreds of JVM calls to build.
@cache
def _parse_column(column: str) -> Column:
    return formats.parse_cell(col(column), column)


@cache
def _find_column_index(column: str) -> Column:
    """Return the index of the column's first occurrence in the header, or -1 if it is missing."""
    return get("positions", [*COLUMN_HEADERS].index(column))


@cache
def _get_cell_text(column: str) -> Column:
    text = get("cells", _find_column_index(column))
    return _unescape_if_needed(text) if COLUMN_TYPES[column] == "string" else text


def _unescape_if_needed(text: Column) -> Column:
    return when(col("escaped"), formats.unescape(text)).otherwise(text)
