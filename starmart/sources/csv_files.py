"""Strict CSV parsing that validates each line independently.

Spark's CSV reader silently repairs malformed quoting and parses numbers and timestamps leniently.
Input files are therefore read as lines of text, and malformed lines are flagged as invalid
instead of being coerced.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from starmart.functions.text import get_type_pattern
from starmart.schemas import STRING, TableSpec

# A quoted or unquoted RFC 4180 text field. One of the two groups captures its content.
_TEXT_FIELD_PATTERN = r'(?:"((?:[^"\n]++|"")*+)"|([^",\r\n]*+))'


@dataclass(frozen=True)
class CsvExport:
    """A landing directory for a table's CSV files. Files are immutable once delivered."""

    folder: str


def read_lines(reader: DataFrameReader | DataStreamReader, directory: str) -> DataFrame:
    """Read a directory's LF- or CRLF-terminated lines as ``file_name`` and ``line_text``.

    By default, Spark also splits on a lone carriage return, which would break values containing one.
    """
    line_text = F.regexp_replace("value", r"\r\z", "").alias("line_text")
    lines = reader.text(directory, lineSep="\n")
    return lines.select(F.col("_metadata.file_path").alias("file_name"), line_text)


def parse_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse ``line_text`` into the columns of ``spec`` and add an ``is_valid`` flag.

    Empty lines and headers are dropped. A line is valid if it has one correctly quoted field per
    column, each field is empty or strictly matches its type's format, and no key field is empty.
    Values are never trimmed or truncated. The parsed columns of an invalid line are null.
    """
    line, fields = F.col("line_text"), F.col("_cells")
    pattern, replacement = _build_line_pattern(spec)
    newline_delimited = F.regexp_replace(line, pattern, replacement)
    # Exploding a one-element array stops the optimizer from inlining the regex in every later filter.
    split_df = lines.where(~line.isin("", ",".join(spec.columns))).withColumn(
        "_cells", F.explode(F.array(F.split(newline_delimited, "\n")))
    )
    is_valid = ~line.contains("\n") & (F.size(fields) > 1)
    values = {}
    for index, (name, data_type) in enumerate(spec.columns.items()):
        field = F.get(fields, index)
        is_non_empty = field != ""
        if data_type == STRING:
            values[name] = F.when(
                is_non_empty, F.replace(field, F.lit('""'), F.lit('"'))
            )
        else:
            values[name] = F.when(is_non_empty, field.try_cast(data_type))
            is_valid &= ~is_non_empty | values[name].isNotNull()
        if name in spec.key:
            is_valid &= is_non_empty
    parsed_df = split_df.withColumns({**values, "is_valid": is_valid}).drop("_cells")
    return parsed_df.withColumns(
        {name: F.when(F.col("is_valid"), F.col(name)) for name in values}
    )


def _build_line_pattern(spec: TableSpec) -> tuple[str, str]:
    """Build a regex for a valid line and a replacement that ends each field with a newline."""
    field_patterns = [
        (
            _TEXT_FIELD_PATTERN
            if data_type == STRING
            else f'(?:"({get_type_pattern(data_type)}|)"|({get_type_pattern(data_type)}|))'
        )
        for data_type in spec.columns.values()
    ]
    replacements = [
        f"${2 * index + 1}${2 * index + 2}\n" for index in range(len(field_patterns))
    ]
    return rf"\A{','.join(field_patterns)}\z", "".join(replacements)
