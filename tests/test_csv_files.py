"""Tests for writing and reading folders of CSV files, using Python's csv module as the reference."""

import csv
import io
import itertools
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quayside import CsvDialect, CsvReceivers, CsvSink, Target, run_load
from quayside.errors import MalformedFileError
from quayside.functions.csv_text import is_well_formed, split_fields, split_records
from quayside.sinks.csv_files import write_bounded_csv, write_csv
from quayside.sources.csv_folders import read_csv, read_csv_by_name, read_csv_records
from quayside.sources.landed_csv import validate_files, read_landed_files
from tests.support.plain_parsers import parse_csv
from tests.support.tables import frame, count_row_tuples, values

DIALECTS = [
    CsvDialect(),
    CsvDialect(";", line_ending="\r\n"),
    CsvDialect("\t", "'", quoting="all"),
]


def generate_all_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in itertools.product(alphabet, repeat=length)
    ]


def make_edge_case_rows():
    """Build rows with every short string of CSV special characters in the first, middle and last field."""
    strings = generate_all_strings("a\"',;\r\n \\#\t\0ø", 3)
    return [
        row
        for text in strings
        for row in ((text, "x", "y"), ("x", text, "y"), ("x", "y", text))
    ]


def read_part_files(folder):
    return [path.read_bytes().decode() for path in sorted(folder.glob("part-*"))]


def parse_records(text, dialect=CsvDialect()):
    lines = io.StringIO(text, newline="")
    return list(
        map(
            tuple,
            csv.reader(
                lines, delimiter=dialect.delimiter, quotechar=dialect.quote, strict=True
            ),
        )
    )


def test_splitting_matches_reference_parser_on_all_short_strings(spark):
    df = frame(spark, "text string", generate_all_strings('a",\r\n', 6))
    for text, records in df.select(
        "text", F.transform(split_records(F.col("text")), split_fields)
    ).collect():
        assert (None if None in records else records) == parse_csv(text), repr(text)
    for text, is_valid in df.select("text", is_well_formed(F.col("text"))).collect():
        assert is_valid == (parse_csv(text) is not None), repr(text)


@pytest.mark.parametrize("dialect", DIALECTS)
def test_special_characters_round_trip_through_csv_module_and_read_csv(
    spark, tmp_path, dialect
):
    rows = make_edge_case_rows()
    folder = tmp_path / "out"
    header = ("a", "b; c, d", "e")
    write_csv(
        frame(spark, "a string, `b; c, d` string, e string", rows), str(folder), dialect
    )
    files = [parse_records(text, dialect) for text in read_part_files(folder)]
    assert len(files) > 1 and all(records[0] == header for records in files)
    assert Counter(record for records in files for record in records[1:]) == Counter(
        rows
    )
    actual = count_row_tuples(read_csv(spark, str(folder), list(header), dialect))
    assert actual == Counter(tuple(field or None for field in row) for row in rows)


@pytest.mark.parametrize("line_ending", ["\n", "\r\n"])
def test_quoting_is_minimal_and_records_are_read_back_verbatim(
    spark, tmp_path, line_ending
):
    def format_record(row):
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=";").writerow(row)
        return buffer.getvalue().removesuffix("\r\n")

    rows = [row for row in make_edge_case_rows() if row[0] == "x"]
    dialect = CsvDialect(";", line_ending=line_ending)
    write_csv(
        frame(spark, "a string, b string, c string", rows), f"{tmp_path}/out", dialect
    )
    records_df = read_csv_records(spark, f"{tmp_path}/out", dialect).select("record")
    assert values(records_df) == sorted(map(format_record, rows))


def test_single_column_with_crlf_preserves_null_row(spark, tmp_path):
    df = frame(spark, "n decimal(38,0)", [Decimal(1), None, Decimal(2)]).coalesce(1)
    write_csv(df, f"{tmp_path}/out", CsvDialect(line_ending="\r\n"))
    assert read_part_files(tmp_path / "out") == ['n\r\n1\r\n""\r\n2\r\n']


@pytest.mark.parametrize("write", [write_csv, write_bounded_csv])
@pytest.mark.parametrize("line_ending", ["\n", "\r\n"])
def test_empty_input_writes_header_only(spark, tmp_path, write, line_ending):
    write(
        frame(spark, "a int, b int", []),
        f"{tmp_path}/out [1]",
        dialect=CsvDialect(line_ending=line_ending),
    )
    assert read_part_files(tmp_path / "out [1]") == ["a,b" + line_ending]


@pytest.mark.parametrize("dialect", DIALECTS[:2])
def test_large_partition_is_split_into_files_read_in_parallel(spark, tmp_path, dialect):
    df = spark.range(0, 230_000, numPartitions=1).withColumn("text", F.lit("a\nb"))
    report = run_load(df, CsvSink(f"{tmp_path}/out", dialect))
    files = [parse_records(text, dialect) for text in read_part_files(tmp_path / "out")]
    assert [len(records) - 1 for records in files] == [100_000, 100_000, 30_000]
    assert all(records[0] == ("id", "text") for records in files)
    assert [record for records in files for record in records[1:]] == [
        (str(n), "a\nb") for n in range(230_000)
    ]
    partition_counts = count_row_tuples(
        read_csv(spark, report.result, report.columns, dialect)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert (
        len(partition_counts) > 1
        and sum(n_rows for _, n_rows in partition_counts) == 230_000
    )


def test_bounded_write_limits_files_by_bytes_not_record_count(spark, tmp_path):
    write_bounded_csv(spark.range(100_001), f"{tmp_path}/out")
    assert [
        len(parse_records(text)) - 1 for text in read_part_files(tmp_path / "out")
    ] == [100_001]


def test_does_not_overwrite_existing_folder(spark, tmp_path):
    with pytest.raises(Exception, match="already exists"):
        write_csv(spark.range(1), str(tmp_path))


@pytest.mark.parametrize(
    "width", ["20", "if(id < 30000, 90, 1)"], ids=["even", "clustered"]
)
@pytest.mark.parametrize("first_id", [0, 40_000], ids=["all tasks", "idle first task"])
def test_bounded_write_respects_size_limit_and_avoids_small_files(
    spark, tmp_path, width, first_id
):
    max_bytes = 600_000
    ids_df = spark.range(0, 150_000, numPartitions=5).filter(F.col("id") >= first_id)
    write_bounded_csv(
        ids_df.withColumn("text", F.expr(f"repeat('x', {width})")),
        f"{tmp_path}/out",
        max_bytes,
    )
    files = read_part_files(tmp_path / "out")
    assert all(
        text.startswith("id,text\n") and len("id,text\n") < len(text) <= max_bytes
        for text in files
    )
    assert sum(map(len, files)) / len(files) > max_bytes / 3
    assert sorted(
        int(record[0]) for text in files for record in parse_records(text)[1:]
    ) == [*range(first_id, 150_000)]


@pytest.mark.parametrize("names", [["id"], ["id", "id"]])
def test_limit_below_record_size_writes_one_file_per_record(spark, tmp_path, names):
    df = spark.range(0, 6, numPartitions=4).select(*names).toDF(*"ab"[: len(names)])
    write_bounded_csv(df, f"{tmp_path}/out", 3)
    files = sorted(
        parse_records(text)[1:] for text in read_part_files(tmp_path / "out")
    )
    assert files == [[(number,) * len(names)] for number in "012345"]


def test_reads_files_with_different_schemas_by_column_name(spark, tmp_path):
    contents = {
        "a.csv": "id,name\n1,x\n",
        "b c+%.csv": 'NAME,extra,Id\r\n"y\r\nz",?,2\r\n',
        "c.csv": "id\n3",
    }
    for name, content in {**contents, "empty.csv": ""}.items():
        (tmp_path / name).write_bytes(content.encode())
    schema = "id int, name string"
    expected = {(1, "x"), (2, "y\r\nz"), (3, None)}
    assert (
        set(count_row_tuples(read_csv_by_name(spark, str(tmp_path), schema)))
        == expected
    )
    validated = validate_files(
        read_landed_files(spark, str(tmp_path)), schema, ["file_name"]
    )
    assert (
        set(count_row_tuples(validated.accepted_records().drop("file_name")))
        == expected
    )


def write_files(folder, contents):
    folder.mkdir()
    for name, content in contents.items():
        (folder / name).write_bytes(content.encode())
    return str(folder)


def test_unusual_file_names_line_endings_and_headers_do_not_drop_or_duplicate_rows(
    spark, tmp_path
):
    contents = {
        "a[1].csv": "id,name\n1,bracket\n",
        "a1.csv": "id,name\n2,plain\r\n\r\n3,mixed\n",
        "{b}*.csv": '\ufeff\r\n"Name",id,NAME\r\nfirst,4,second',
    }
    df = read_csv_by_name(
        spark, write_files(tmp_path / "in [2]", contents), "id int, name string"
    )
    assert count_row_tuples(df) == Counter(
        [(1, "bracket"), (2, "plain"), (3, "mixed"), (4, "first")]
    )


def test_malformed_file_raises_with_file_name(spark, tmp_path):
    # These files are synthetic and intentionally malformed.
    with pytest.raises(MalformedFileError, match="open.csv"):
        read_csv_by_name(
            spark,
            write_files(tmp_path / "open", {"open.csv": 'a,b\n1,"x\n2,y\n3,z\n'}),
            "a int",
        )
    for name, record in {
        "ragged": "1,2,3",
        "stray": '1,a"b"c',
        "return": "1,a\rb",
    }.items():
        with pytest.raises(Exception, match=f"{name}.csv is malformed"):
            read_csv_by_name(
                spark,
                write_files(tmp_path / name, {f"{name}.csv": f"a,b\n{record}\n"}),
                "a int",
            ).count()


@pytest.mark.parametrize("dialect", DIALECTS)
def test_read_by_name_handles_fields_spanning_split_boundaries(
    spark, tmp_path, settings, dialect
):
    rows = [*make_edge_case_rows()[::5], ("long", "line\n" * 900, "end")]
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=dialect.delimiter, quotechar=dialect.quote).writerows(
        [("c", "b", "a"), *rows]
    )
    settings({"spark.sql.files.maxPartitionBytes": "1000"})
    folder = write_files(tmp_path / "in", {"big.csv": buffer.getvalue()})
    actual_df = read_csv_by_name(spark, folder, "c string, b string, a string", dialect)
    assert count_row_tuples(actual_df) == Counter(
        tuple(field or None for field in row) for row in rows
    )


@pytest.mark.parametrize(
    "dialect, options",
    [
        (
            CsvDialect(line_ending="\r\n", quoting="non_numbers", encoding="UTF-16LE"),
            {"quoting": csv.QUOTE_NONNUMERIC},
        ),
        (
            CsvDialect(
                quoting="none", escape="\\", encoding="US-ASCII", replacement="?"
            ),
            {"quoting": csv.QUOTE_NONE, "escapechar": "\\"},
        ),
    ],
)
def test_custom_quoting_and_encoding_produce_exact_bytes_and_file_stats(
    spark, tmp_path, settings, dialect, options
):
    rows = [
        (number or None, row[0])
        for number, row in enumerate(
            [*make_edge_case_rows()[::9], (None,), ("🙂\n" * 700,)]
        )
    ]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=dialect.line_ending, **options).writerows(
        [("n", "ø"), *rows]
    )
    expected = buffer.getvalue().encode(dialect.encoding, "replace")
    report = run_load(
        frame(spark, "n int, `ø` string", rows).coalesce(1),
        CsvSink(f"{tmp_path}/out", dialect),
    )
    assert [path.read_bytes() for path in tmp_path.glob("out/part-*")] == [expected]
    settings({"spark.sql.files.maxPartitionBytes": "701"})
    assert count_row_tuples(report.files.select("file_no", "n_rows", "size_bytes")) == {
        (0, len(rows), len(expected)): 1
    }
    records = values(read_csv_records(spark, report.result, dialect).select("record"))
    assert len(records) == len(rows)
    assert all(
        dialect.encode(record + dialect.line_ending) in expected for record in records
    )


def test_unencodable_character_fails_write(spark, tmp_path):
    with pytest.raises(Exception, match="ISO-8859-1 lacks"):
        write_csv(
            frame(spark, "text string", ["€"]),
            f"{tmp_path}/out",
            CsvDialect(encoding="ISO-8859-1"),
        )


def test_small_bounded_write_preserves_scan_parallelism(spark, tmp_path):
    write_bounded_csv(
        spark.range(0, 80, numPartitions=8).select("id", F.spark_partition_id()),
        f"{tmp_path}/out",
    )
    (text,) = read_part_files(tmp_path / "out")
    assert {partition_id for _, partition_id in parse_records(text)[1:]} == set(
        "01234567"
    )


def test_all_receivers_get_same_source_snapshot(spark, tmp_path, database):
    sinks = {
        "one": CsvSink(f"{tmp_path}/one"),
        "many": CsvSink(f"{tmp_path}/many", max_file_bytes=200),
    }
    nondeterministic_df = spark.range(20).select(
        "id", F.expr("reflect('java.util.UUID', 'randomUUID')").alias("token")
    )
    report = run_load(
        nondeterministic_df,
        CsvReceivers(sinks, Target(spark, f"{database}.manifest", "")),
    )
    assert count_row_tuples(read_csv(spark, report.result["one"])) == count_row_tuples(
        read_csv(spark, report.result["many"])
    )
    manifest_df = spark.table(f"{database}.manifest")
    assert dict(manifest_df.groupBy("receiver").sum("n_rows").collect()) == {
        "one": 20,
        "many": 20,
    }
