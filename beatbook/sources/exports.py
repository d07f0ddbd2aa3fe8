"""Read the raw CSV export as string columns, parsing each file according to its own header.

Each record is one line terminated by LF or CRLF; any other CR is data. Lines that are empty or
contain only spaces are skipped. Quoted fields may contain commas and doubled quotes, and backslash
is not an escape character. Empty and missing fields are null, extra fields are dropped, and values
are never trimmed or cast. Spark's CSV reader differs on several of these points, so lines are
parsed as text.

The ``columns`` argument maps header fields to column names, case-insensitively. Several fields may
map to the same column, and a column's own name always maps to it.
"""

import csv
import re
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    expr,
    format_string,
    left,
    length,
    lit,
    lower,
    nullif,
    nullifzero,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring,
    transform,
    trim,
    when,
)

from beatbook.functions.text import quoted
from beatbook.operators.relational import create_small_dataframe
from beatbook.operators.skew import broadcast_if_small
from beatbook.schema import EXPORT_COLUMNS, INCIDENT_COLUMNS
from beatbook.sources.folders import create_file_stream_reader, head_reader
from beatbook.sources.tables import with_study_keys

# Files up to this size are read whole, including the header. Larger files are split across tasks.
WHOLE_FILE_BYTES = 16 << 20

_MAX_HEADERS = 10_000

# Bytes fetched from a large file to find its header, and the number of concurrent fetches.
_HEAD_BYTES = 16 << 10
_HEADS_AT_ONCE = 16

# Possessive quantifiers match a field of any length without recursion.
QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'

_HEADER_FAULT = re.compile(r"the header of .* lacks .*?\]")


class MissingFieldError(ValueError):
    """Raised when a file's header is missing required fields."""


def column_names(columns: Mapping[str, str]) -> list[str]:
    """Return the distinct target column names of a mapping, in order."""
    return list(dict.fromkeys(columns.values()))


def read_records(
    spark: SparkSession,
    source: str | Sequence[str],
    columns: Mapping[str, str],
    required: Collection[str] = (),
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read CSV records into the mapped columns, plus an ``_origin`` lineage struct.

    ``source`` is a file, a directory, or a subset of the paths returned by :func:`list_files`.
    ``_origin`` contains ``source_file``, ``line_text`` and ``fits``, which is true if the line has
    as many fields as its header. Columns missing from a file are null, but the read fails if a
    ``required`` column or every column is missing. See :func:`naming_header_faults`.
    """
    small_df, large_df = _read_files_by_size(spark, source, whole_file_bytes)
    lines_df = _with_layout(small_df, columns, required).select(
        "source_file", "layout", explode_outer("lines").alias("line_text")
    )
    records_df = _parsed(lines_df.filter(_is_not_blank("line_text")), columns)
    if large_df.isEmpty():
        return records_df
    headers_df = _fetch_headers(spark, source, whole_file_bytes)
    return records_df.union(parse_records(large_df, columns, required, headers_df))


def stream_lines(spark: SparkSession, path: str, files_per_batch: int) -> DataFrame:
    """Stream lines from files arriving in ``path``. Parse each batch with :func:`parse_records`."""
    return _get_non_blank_lines(
        create_file_stream_reader(spark, files_per_batch).text(path, lineSep="\n")
    )


def parse_records(
    lines_df: DataFrame,
    columns: Mapping[str, str],
    required: Collection[str] = (),
    headers_df: DataFrame | None = None,
) -> DataFrame:
    """Parse a DataFrame of CSV lines into the same format as :func:`read_records`.

    ``headers_df`` holds the ``header`` of each ``source_file``. If omitted, the headers are
    extracted in an extra pass.
    """
    flagged_df = _with_header_flag(lines_df)
    if headers_df is None:
        headers_df = _extract_headers(flagged_df)
    layouts_df = _with_layout(headers_df, columns, required).drop("header")
    records_df = flagged_df.filter("NOT opens").join(
        broadcast_if_small(layouts_df), "source_file"
    )
    return _parsed(records_df, columns)


def read_incidents(
    spark: SparkSession, path: str, columns: Mapping[str, str] = EXPORT_COLUMNS
) -> DataFrame:
    """Read the export's records into the mapped ``columns`` as strings."""
    return read_records(spark, path, columns).drop("_origin")


def read_raw(
    spark: SparkSession,
    path: str,
    default_header: Sequence[str] = tuple(EXPORT_COLUMNS),
) -> DataFrame:
    """Read all fields under their header names, using ``default_header`` if every file is empty."""
    small_df, large_df = _read_files_by_size(spark, path, WHOLE_FILE_BYTES)
    headers_df = small_df.select("header").union(
        _extract_headers(_with_header_flag(large_df)).select("header")
    )
    headers = [
        row.header
        for row in headers_df.distinct().orderBy("header").take(_MAX_HEADERS + 1)
    ]
    if len(headers) > _MAX_HEADERS:
        raise ValueError(
            f"{path} holds over {_MAX_HEADERS} different headers; is it one export?"
        )
    fields = [
        field for header in csv.reader(headers) for field in header if field
    ] or default_header
    column_mapping = {field.lower(): field for field in fields}
    return read_incidents(spark, path, column_mapping)


def normalize(
    raw_df: DataFrame, columns: Mapping[str, str] = INCIDENT_COLUMNS
) -> DataFrame:
    """Select and rename the export's fields to the study's columns, and add its grouping keys."""
    available = {field.lower(): field for field in raw_df.columns}
    renamed_cols = []
    for name, fields in _fields_by_column(columns).items():
        if not (
            matches := [
                available[field.lower()]
                for field in fields
                if field.lower() in available
            ]
        ):
            raise MissingFieldError(
                f"the export lacks the field {fields[0]}; it has {raw_df.columns}"
            )
        renamed_cols.append(col(quoted(matches[0])).alias(name))
    return with_study_keys(raw_df.select(*renamed_cols))


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the export's non-empty files as ``source_file``, without opening them."""
    return (
        _recursive_reader(spark).format("binaryFile").load(path).select(_source_file())
    )


@contextmanager
def naming_header_faults() -> Iterator[None]:
    """Re-raise Spark job failures caused by an invalid header as :class:`MissingFieldError`."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if error_match := _HEADER_FAULT.search(str(error)):
            raise MissingFieldError(error_match[0]) from error
        raise


def _recursive_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.option("recursiveFileLookup", True)


def _source_file() -> Column:
    return col("_metadata.file_path").alias("source_file")


def _is_not_blank(name: str) -> Column:
    return trim(name) != ""


def _patterns(source: str | Sequence[str]) -> str | list[str]:
    """URL-decode and glob-escape listed paths so they match literally. Return a string as is."""
    if isinstance(source, str):
        return source
    return [re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(path)) for path in source]


def _read_files_by_size(
    spark: SparkSession, source: str | Sequence[str], whole_file_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Read small files as one row each (``header``, ``lines``) and large files line by line."""
    source = _patterns(source)
    is_small = col("_metadata.file_size") <= whole_file_bytes
    lines = split(regexp_replace("value", r"\A\x{FEFF}?(?: *+\r?\n)*+", ""), r"\r?\n")
    small_df = (
        _recursive_reader(spark)
        .text(source, wholetext=True)
        .filter(is_small)
        .select(_source_file(), explode(array(lines)).alias("lines"))
        .selectExpr(
            "source_file", "lines[0] AS header", "slice(lines, 2, size(lines)) AS lines"
        )
    )
    large_df = _get_non_blank_lines(
        _recursive_reader(spark).text(source, lineSep="\n").filter(~is_small)
    )
    return small_df.filter(_is_not_blank("header")), large_df


def _get_non_blank_lines(text: DataFrame) -> DataFrame:
    """Return non-blank lines, with ``opens`` flagging those in the first block of their file."""
    value = col("value")
    line = when(value.endswith("\r"), left(value, length(value) - 1)).otherwise(value)
    is_first_block = expr("_metadata.file_block_start = 0 AS opens")
    lines_df = text.select(_source_file(), line.alias("line_text"), is_first_block)
    return lines_df.filter(_is_not_blank("line_text"))


def _with_header_flag(lines_df: DataFrame) -> DataFrame:
    """Restrict ``opens`` to each file's first line. Relies on tasks reading a block in order."""

    def flag_headers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_file = ""
        for batch in batches:
            files = pc.if_else(batch["opens"], batch["source_file"], "")
            prev_files = pa.concat_arrays(
                [pa.array([last_file], files.type), files[:-1]]
            )
            last_file = files[-1].as_py()
            yield batch.set_column(
                2, "opens", pc.and_(batch["opens"], pc.not_equal(files, prev_files))
            )

    return lines_df.mapInArrow(
        flag_headers, "source_file string, line_text string, opens boolean"
    )


def _extract_headers(flagged_df: DataFrame) -> DataFrame:
    return flagged_df.filter("opens").selectExpr("source_file", "line_text AS header")


def _fetch_headers(
    spark: SparkSession, source: str | Sequence[str], whole_file_bytes: int
) -> DataFrame | None:
    """Like :func:`_extract_headers`, but read only the first bytes of each large file.

    Return None if there are too many files to open on the driver, or if a header extends beyond
    the fetched bytes.
    """
    files_df = _recursive_reader(spark).format("binaryFile").load(_patterns(source))
    large_df = files_df.filter(col("length") > whole_file_bytes).select(_source_file())
    paths = [
        row.source_file
        for row in large_df.orderBy("source_file").take(_MAX_HEADERS + 1)
    ]
    if len(paths) > _MAX_HEADERS:
        return None
    read_head = head_reader(spark, _HEAD_BYTES)

    def read_header(path: str) -> str | None:
        head = read_head(path).decode("utf-8-sig", "replace")
        complete_lines = re.split(r"\r?\n", head)[:-1]
        return next((line for line in complete_lines if line.strip(" ")), None)

    with ThreadPoolExecutor(_HEADS_AT_ONCE) as pool:
        headers = list(pool.map(read_header, paths))
    if None in headers:
        return None
    return create_small_dataframe(
        spark, list(zip(paths, headers)), "source_file string, header string"
    )


def _fields_by_column(columns: Mapping[str, str]) -> dict[str, list[str]]:
    return {
        name: [*(field for field in columns if columns[field] == name), name]
        for name in column_names(columns)
    }


def _with_layout(
    files_df: DataFrame, columns: Mapping[str, str], required: Collection[str]
) -> DataFrame:
    """Add ``layout``: the header's field count (``width``) and 0-based indexes (``places``)."""
    column_fields = _fields_by_column(columns)
    header_names = transform(
        _split_csv_line("header"), lambda field: lower(_unquote_field(field))
    )
    indexes = {
        name: coalesce(
            *(
                nullifzero(array_position("names", field.lower())) - 1
                for field in fields
            )
        )
        for name, fields in column_fields.items()
    }
    missing_exprs = (
        when(indexes[name].isNull(), fields[0])
        for name, fields in column_fields.items()
    )
    missing = array_compact(array(*missing_exprs))
    is_invalid = size(missing) == len(column_fields)
    for name in required:
        is_invalid |= indexes[name].isNull()
    message = format_string(
        "the header of %s lacks %s", "source_file", missing.cast("string")
    )
    layout = struct(
        size("names").alias("width"), array(*indexes.values()).alias("places")
    )
    validated_layout = when(is_invalid, raise_error(message)).otherwise(layout)
    # Emitting the layout from a generator forces validation even for files with no records.
    with_names_df = files_df.withColumn("names", header_names)
    return with_names_df.withColumn("layout", explode(array(validated_layout))).drop(
        "names"
    )


def _parsed(lines_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    def extract_value(index: int) -> Column:
        field = expr(f"get(fields, int(layout.places[{index}]))")
        return nullif(_unquote_field(field), lit(""))

    values = (
        extract_value(index).alias(name)
        for index, name in enumerate(column_names(columns))
    )
    origin = expr(
        "struct(source_file, line_text, size(fields) = layout.width fits) AS _origin"
    )
    return lines_df.withColumn("fields", _split_csv_line("line_text")).select(
        *values, origin
    )


def _split_csv_line(name: str) -> Column:
    """Split a line into fields, keeping quotes. A malformed quoted field ends at the next comma."""
    fields = regexp_extract_all(
        concat(name, lit(",")), lit(f"({QUOTED_FIELD}|[^,]*+),")
    )
    return when(col(name).contains('"'), fields).otherwise(split(name, ","))


def _unquote_field(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)
