"""Read folders of CSV files of any size, without loading whole files into memory."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quayside.errors import MalformedFileError
from quayside.functions.csv_text import (
    BYTE_ORDER_MARK,
    CsvDialect,
    split_fields_with_dialect,
    strip_byte_order_mark,
)
from quayside.operators.conform import as_schema, fit_to_schema
from quayside.storage import escape_glob_path, materialize


def read_csv(
    spark: SparkSession,
    path: str,
    column_names: list[str] | None = None,
    dialect: CsvDialect = CsvDialect(),
) -> DataFrame:
    """Read CSV files with a common header as untrimmed string columns. Empty fields become null.

    The read fails if a file's header differs from the others, or from `column_names` if provided.
    """
    reader = spark.read.options(
        header=True,
        enforceSchema=False,
        multiLine=True,
        mode="FAILFAST",
        sep=dialect.delimiter,
        quote=dialect.quote,
        escape=dialect.quote,
        charToEscapeQuoteEscaping=dialect.quote,
        lineSep=dialect.line_ending,
        encoding=dialect.encoding,
    )
    if column_names:
        reader = reader.schema(
            StructType([StructField(name, StringType()) for name in column_names])
        )
    return reader.csv(escape_glob_path(path))


def read_csv_by_name(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    dialect: CsvDialect = CsvDialect(),
) -> DataFrame:
    """Read all CSV files under `folder` into `schema`, matching columns by name regardless of order or case.

    Records may end in LF or CRLF, blank lines are skipped, and the first of any duplicate header names is used.
    An unclosed quote raises immediately. Other malformed quoting, a field count that differs from the header's,
    or a value that cannot be cast to its column type fails when the DataFrame is evaluated.

    Even a single large file is read in parallel. A first pass captures the headers and counts the quotes in each
    file split, which determines whether the following splits start inside a quoted field.
    """
    if dialect.quoting == "none":
        raise ValueError("Only files with quoting can be read by name")
    schema, lines_df = as_schema(schema), _read_lines(
        spark, folder, replace(dialect, line_ending="\n")
    )
    splits_df = _summarize_splits(lines_df)
    if malformed_file := splits_df.filter("is_unclosed").select("file_path").first():
        raise MalformedFileError(f"A quote in {malformed_file[0]} is never closed")
    header_names = F.transform(
        split_fields_with_dialect(_strip_trailing_cr(F.col("header")), dialect), F.lower
    )
    positions = F.array(
        *(
            F.array_position("names", name.lower()).cast("int") - 1
            for name in schema.names
        )
    )
    layouts_df = splits_df.filter(F.col("header").isNotNull()).withColumn(
        "names", header_names
    )
    layouts_df = layouts_df.select(
        "file",
        "file_path",
        F.array_size("names").alias("width"),
        positions.alias("positions"),
    )

    fields = F.col("fields")
    records_df = _records(lines_df, splits_df).join(
        materialize(layouts_df, "csv-layouts"), "file"
    )
    records_df = records_df.withColumn(
        "fields",
        F.explode(
            F.array(
                split_fields_with_dialect(_strip_trailing_cr(F.col("record")), dialect)
            )
        ),
    )
    error_message = F.format_string(
        "A record of %s is malformed or of the wrong width: %.200s",
        "file_path",
        "record",
    )
    valid_df = records_df.filter(
        F.when(F.array_size(fields) == F.col("width"), True).otherwise(
            F.raise_error(error_message)
        )
    )
    string_columns = (
        F.nullif(F.get(fields, F.get("positions", index)), F.lit("")).alias(name)
        for index, name in enumerate(schema.names)
    )
    return fit_to_schema(valid_df.select(*string_columns), schema)


def read_csv_records(
    spark: SparkSession, folder: str, dialect: CsvDialect = CsvDialect()
) -> DataFrame:
    """Return each raw `record` with its `file_name`, excluding headers and trailing line endings."""
    lines_df = _read_lines(spark, folder, dialect)
    splits_df = _summarize_splits(lines_df)
    file_names_df = splits_df.filter(F.col("header").isNotNull()).select(
        "file", "file_name"
    )
    return (
        _records(lines_df, splits_df)
        .join(file_names_df, "file")
        .select("file_name", "record")
    )


def get_csv_file_stats(
    spark: SparkSession, folder: str, dialect: CsvDialect = CsvDialect()
) -> DataFrame:
    """Return the `file_name`, `size_bytes` and `n_rows` (excluding the header) of each file. Evaluated lazily."""
    lines_df = _read_lines(spark, folder, dialect).drop("text")
    has_unescaped_ending = ~F.col("runs_on")
    has_odd_quote_count = F.sum("n_quotes").over(_cumulative_line_window()) % 2 == 1
    grouped_by_split = lines_df.withColumn("is_odd", has_odd_quote_count).groupBy(
        "file_name", "size_bytes", "split"
    )
    splits_df = grouped_by_split.agg(
        F.sum("n_quotes").alias("n_quotes"),
        F.count_if(has_unescaped_ending & ~F.col("is_odd")).alias("n_if_outside"),
        F.count_if(has_unescaped_ending & F.col("is_odd")).alias("n_if_inside"),
    )
    preceding_quote_count = F.sum("n_quotes").over(
        Window.partitionBy("file_name").orderBy("split")
    ) - F.col("n_quotes")
    record_count = F.when(
        preceding_quote_count % 2 == 1, F.col("n_if_inside")
    ).otherwise(F.col("n_if_outside"))
    split_counts_df = splits_df.withColumn("n_records", record_count)
    return split_counts_df.groupBy("file_name", "size_bytes").agg(
        (F.sum("n_records") - 1).alias("n_rows")
    )


def _read_lines(spark: SparkSession, folder: str, dialect: CsvDialect) -> DataFrame:
    """Return each line's `text`, position, quote count (`n_quotes`) and whether its ending is escaped (`runs_on`)."""
    reader = spark.read.options(
        lineSep=dialect.line_ending, encoding=dialect.encoding, recursiveFileLookup=True
    )
    value = F.col("value")
    text = F.col("text")
    is_utf8 = dialect.encoding == "UTF-8"
    decoded_text = (
        F.validate_utf8(value)
        if is_utf8
        else F.decode(value.cast("binary"), dialect.encoding)
    )
    lines_df = reader.text(escape_glob_path(folder)).select(
        F.xxhash64("_metadata.file_path").alias("file"),
        "_metadata.file_path",
        "_metadata.file_name",
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"),
        F.lit(dialect.line_ending).alias("ending"),
        decoded_text.alias("text"),
    )
    if dialect.quoting != "none":
        quote_count = F.length(text) - F.length(F.replace(text, F.lit(dialect.quote)))
        quote_count = F.when(text.contains(dialect.quote), quote_count).otherwise(0)
        return lines_df.withColumns({"n_quotes": quote_count, "runs_on": F.lit(False)})
    trailing_escape_count = F.length(text) - F.length(
        F.rtrim(text, F.lit(dialect.escape))
    )
    return lines_df.withColumns(
        {"n_quotes": F.lit(0), "runs_on": trailing_escape_count % 2 == 1}
    )


def _summarize_splits(lines_df: DataFrame) -> DataFrame:
    """Return the parser state at the start of each file split. A file's first non-blank line is its `header`."""
    has_text = ~_is_blank(F.col("text"))
    quote_count = F.col("n_quotes")
    splits_df = lines_df.groupBy("file", "file_path", "file_name", "split").agg(
        F.sum("n_quotes").alias("n_quotes"),
        F.max_by("runs_on", "line").alias("runs_on"),
        F.min_by("text", F.when(has_text, F.col("line"))).alias("first_text"),
    )
    split_window = Window.partitionBy("file").orderBy("split")
    header = F.when(
        F.count("first_text").over(split_window) == 1,
        strip_byte_order_mark(F.col("first_text")),
    )
    summary_df = splits_df.select(
        "file",
        "file_path",
        "file_name",
        "split",
        header.alias("header"),
        (F.sum(quote_count).over(split_window) - quote_count).alias("quotes_before"),
        F.lag("runs_on", 1, False).over(split_window).alias("is_run_into"),
        (F.sum(quote_count).over(Window.partitionBy("file")) % 2 == 1).alias(
            "is_unclosed"
        ),
    )
    return materialize(summary_df, "csv-splits")


def _records(lines_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Return `file` and `record`, skipping headers and blank lines. Only multiline records are aggregated."""
    text = F.col("text")
    starts_record = F.col("opens")
    ends_record = F.col("closes")
    has_header = F.col("header").isNotNull().alias("has_header")
    split_state_df = splits_df.select(
        "file", "split", "quotes_before", "is_run_into", has_header
    )
    cumulative_quote_count = F.col("quotes_before") + F.sum("n_quotes").over(
        _cumulative_line_window()
    )
    is_continuation = F.coalesce(
        F.lag("runs_on").over(Window.partitionBy("file", "split").orderBy("line")),
        "is_run_into",
    )
    flagged_df = (
        lines_df.drop("file_path", "file_name")
        .join(split_state_df, ["file", "split"])
        .withColumns(
            {
                "opens": ((cumulative_quote_count - F.col("n_quotes")) % 2 == 0)
                & ~is_continuation,
                "closes": (cumulative_quote_count % 2 == 0) & ~F.col("runs_on"),
                "is_header": F.col("has_header")
                & (F.count_if(~_is_blank(text)).over(_cumulative_line_window()) == 1),
            }
        )
    )
    single_line_df = flagged_df.filter(
        starts_record & ends_record & ~F.col("is_header") & ~_is_blank(text)
    ).select("file", text.alias("record"))

    def concat_text(order_by: str) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.struct(order_by, text)))["text"], ""
        ).alias("text")

    # Concatenate the lines of each multiline record within each split first, then across the splits it spans.
    partial_lines_df = flagged_df.filter(~(starts_record & ends_record)).withColumns(
        {
            "text": F.when(ends_record, text).otherwise(F.concat(text, "ending")),
            "number": F.count_if(starts_record).over(_cumulative_line_window()),
        }
    )
    flag_aggs = [F.max(name).alias(name) for name in ("opens", "closes", "is_header")]
    fragments_df = partial_lines_df.groupBy("file", "split", "number").agg(
        concat_text("line"), *flag_aggs
    )
    is_complete = starts_record & ends_record
    fragment_window = Window.partitionBy(
        "file", F.when(is_complete, F.col("split"))
    ).orderBy("split", "number")
    fragments_df = fragments_df.withColumn(
        "start",
        F.max(F.when(starts_record, F.struct("split", "number"))).over(fragment_window),
    )
    multiline_df = (
        fragments_df.groupBy("file", "start")
        .agg(concat_text("split"), *flag_aggs)
        .filter(~F.col("is_header"))
    )
    return single_line_df.union(multiline_df.select("file", text))


def _cumulative_line_window() -> WindowSpec:
    return (
        Window.partitionBy("file", "split")
        .orderBy("line")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _is_blank(text: Column) -> Column:
    return text.isin("", "\r", BYTE_ORDER_MARK, f"{BYTE_ORDER_MARK}\r")


def _strip_trailing_cr(record: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)
