"""Read CSV exports delivered as arbitrarily split byte chunks, without assembling a whole file on one node.

`tasks` has one row per export: task_id, task_state, header_names, data_types, chunk_ids and any pass-through
columns. `chunks` has task_id, chunk_id and content.

A line feed terminates a record only outside quotes, and the parity of the preceding quote count determines
whether a chunk starts inside quotes. One pass computes summary statistics per chunk, and a running sum over them
locates each chunk's first record boundary. Moving the bytes before that boundary to the previous chunk yields
roughly chunk-sized *segments* of complete records, which are validated and parsed in parallel at any file size.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.columns import coalesce_zero
from quayside.functions.csv_text import (
    get_field_by_name,
    split_fields,
    split_records,
    strip_byte_order_mark,
)
from quayside.storage import materialize

COMPLETE = "COMPLETE"
OK = "ok"

# The chunk to request when the service returns an empty chunk list.
DEFAULT_CHUNK_ID = "0"

CHUNK_KEY = ["task_id", "chunk_id"]

_FIRST_RECORD_PATTERN = r'(?:[^"\n]++|"[^"]*+")*+\n'
_QUOTED_REMAINDER_PATTERN = r'[^"]*+"'
_FIRST_LEAD_BYTE_PATTERN = r"[\x80-\xBF]*+[^\x80-\xBF]"


@dataclass(frozen=True)
class ValidatedExports:
    """Export validation results. `verdicts` holds the tasks with their `outcome`, `n_bytes` and `n_records`."""

    verdicts: DataFrame
    segments: DataFrame

    def sound(self) -> DataFrame:
        """Return the validation results of the tasks that are valid and can be loaded."""
        return self.verdicts.filter(F.col("outcome") == OK)

    def rejected(self) -> DataFrame:
        """Return the tasks that failed validation, each with its rejection reason."""
        return self.verdicts.filter(F.col("outcome") != OK).select(
            "task_id", F.col("outcome").alias("reason")
        )

    def records(self, *, numbered: bool = True) -> DataFrame:
        """Return one row per record of each valid task: the task's columns, 1-based `record_no` and the `fields` array.

        Each file's header record is dropped, since column names come from the task metadata. Numbering requires an
        offset per segment; with `numbered=False`, `record_no` is omitted and only one row per task is joined in.
        """
        tasks = self.sound().drop("chunk_ids", "outcome", "n_bytes", "n_records")
        if numbered:
            preceding_window = (
                Window.partitionBy("task_id")
                .orderBy("segment_no")
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            join_keys = ["task_id", "segment_no"]
            record_offset = F.col("_before")
            offsets = self.segments.select(
                *join_keys,
                coalesce_zero(F.sum("n_records").over(preceding_window)).alias(
                    "_before"
                ),
            )
        else:
            join_keys = ["task_id"]
            record_offset = F.col("segment_no") - F.col("_header_in")
            non_empty_segments = self.segments.filter(F.col("n_records") > 0)
            offsets = non_empty_segments.groupBy(*join_keys).agg(
                F.min("segment_no").alias("_header_in")
            )
        # Without a join hint or accurate size statistics, Spark might broadcast the segments and parse them in one task.
        task_offsets = offsets.join(tasks, "task_id")
        task_offsets = (
            task_offsets.hint("shuffle_hash")
            if numbered
            else materialize(task_offsets, "sound-exports")
        )
        return (
            self.segments.select("task_id", "segment_no", "text")
            .join(task_offsets, join_keys)
            .select(
                "*",
                F.posexplode(split_records(F.col("text"))).alias(
                    "_position", "_record"
                ),
            )
            .withColumn("record_no", record_offset + F.col("_position"))
            .filter(F.col("record_no") > 0)
            .select(
                *tasks.columns,
                "record_no",
                split_fields(F.col("_record")).alias("fields"),
            )
            .drop(*([] if numbered else ["record_no"]))
        )

    def field_names(self) -> list[str]:
        """Return the distinct column names of all valid exports, ordered by earliest header position, then name."""
        names = (
            self.sound()
            .select(F.posexplode("header_names").alias("position", "name"))
            .dropna()
        )
        ordered = (
            names.groupBy("name")
            .agg(F.min("position").alias("position"))
            .sort("position", "name")
        )
        return [row.name for row in ordered.collect()]

    def fields(self) -> DataFrame:
        """Explode the records into one row per field: 1-based field_no, field_name, declared_type and field_value."""
        records = self.records()
        passthrough_columns = records.drop(
            "fields", "header_names", "data_types"
        ).columns
        return records.select(
            "*", F.posexplode("fields").alias("_position", "field_value")
        ).select(
            *passthrough_columns,
            (F.col("_position") + 1).alias("field_no"),
            F.get("header_names", "_position").alias("field_name"),
            F.get("data_types", "_position").alias("declared_type"),
            "field_value",
        )


def export_field(name: str) -> Column:
    """Return the field whose header name is exactly `name`, or null if the export has no such column."""
    return get_field_by_name("fields", "header_names", name).alias(name)


def export_fields(
    names: Sequence[str], reserved_names: Sequence[str] = ()
) -> list[Column]:
    """Return `export_field` for each name. Table columns are case-insensitive, so collisions get a numeric suffix."""
    used_names = {"", *(name.lower() for name in reserved_names)}
    columns = []
    for name in dict.fromkeys(names):
        candidates = chain([name], (f"{name} ({suffix})" for suffix in count(2)))
        unique_name = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names.add(unique_name.lower())
        columns.append(export_field(name).alias(unique_name))
    return columns


def list_expected_chunks(tasks: DataFrame) -> DataFrame:
    """Return one row per expected chunk of each completed task: task_id, n_chunks, 0-based chunk_no and chunk_id."""
    chunk_ids = F.when(F.array_size("chunk_ids") > 0, F.col("chunk_ids")).otherwise(
        F.lit([DEFAULT_CHUNK_ID])
    )
    return (
        tasks.filter(F.col("task_state") == COMPLETE)
        .select(
            "task_id",
            F.array_size(chunk_ids).alias("n_chunks"),
            chunk_ids.alias("chunk_ids"),
        )
        .select(
            "task_id",
            "n_chunks",
            F.posexplode("chunk_ids").alias("chunk_no", "chunk_id"),
        )
    )


def validate_exports(tasks: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return the tasks with their validation results, without retaining any records.

    `outcome` is the first match among not_complete, no_metadata, missing_chunk, bad_encoding, bad_csv,
    wrong_width and ok. `n_bytes` is set for files with all chunks present, and `n_records` for valid files.
    """
    return _compute_task_outcomes(
        tasks, _validate_segments(_build_segments(tasks, chunks))
    )


def read_exports(tasks: DataFrame, chunks: DataFrame) -> ValidatedExports:
    """Realign and validate the exports once, reusing the segments for both validation results and records."""
    segments = realign_chunks(tasks, chunks)
    return ValidatedExports(
        materialize(_compute_task_outcomes(tasks, segments), "export-verdicts"),
        segments,
    )


def realign_chunks(tasks: DataFrame, chunks: DataFrame) -> DataFrame:
    """Materialize the segments of all complete files: task_id, segment_no, text, n_records, bad_encoding and bad_csv."""
    return materialize(
        _validate_segments(_build_segments(tasks, chunks)), "export-segments"
    )


def _has_metadata() -> Column:
    return F.col("header_names").isNotNull() & F.col("data_types").isNotNull()


def _summarize_chunks(tasks: DataFrame, chunks: DataFrame) -> DataFrame:
    """Compute each expected chunk's quote count and its candidate split offsets for starting outside or inside quotes."""
    expected_chunks = list_expected_chunks(tasks.filter(_has_metadata()))
    text = F.col("_text")

    def get_match_end(pattern: str) -> Column:
        return F.length(F.regexp_extract(text, rf"\A{pattern}", 0))

    # Latin-1 maps each byte to one character, so positions are byte offsets and partial multi-byte characters are safe.
    return (
        chunks.join(expected_chunks, CHUNK_KEY)
        .withColumn("_text", F.decode("content", "ISO-8859-1"))
        .select(
            *expected_chunks.columns,
            (F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))).alias(
                "n_quotes"
            ),
            get_match_end(_FIRST_RECORD_PATTERN).alias("end_if_outside"),
            get_match_end(_QUOTED_REMAINDER_PATTERN + _FIRST_RECORD_PATTERN).alias(
                "end_if_inside"
            ),
            get_match_end(_FIRST_LEAD_BYTE_PATTERN).alias("first_character"),
        )
        .distinct()
    )


def _cuts(tasks: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return, for each chunk of a complete file, its split offset `cut` (null if none) and the segment it starts in.

    The windows run over one narrow row per chunk, so each partition is bounded by the size of the task's chunk list.
    """
    file_window = Window.partitionBy("task_id")
    preceding_window = file_window.orderBy("chunk_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    has_unclosed_quote = F.sum("n_quotes").over(file_window).bitwiseAND(1) == 1
    starts_in_quotes = F.sum("n_quotes").over(preceding_window).bitwiseAND(1) == 1
    # There are no record boundaries after an unclosed quote. Such a file is invalid anyway, so split it on
    # character boundaries instead, which lets its encoding still be validated in parallel.
    split_offset = (
        F.when(has_unclosed_quote, F.nullifzero("first_character") - 1)
        .when(starts_in_quotes, F.nullifzero("end_if_inside"))
        .otherwise(F.nullifzero("end_if_outside"))
    )
    return (
        _summarize_chunks(tasks, chunks)
        .withColumns({"cut": split_offset, "n_present": F.count("*").over(file_window)})
        .filter(F.col("n_present") == F.col("n_chunks"))
        .select(
            *CHUNK_KEY,
            "chunk_no",
            "cut",
            F.count("cut").over(preceding_window).alias("starts_in"),
        )
    )


def _build_segments(tasks: DataFrame, chunks: DataFrame) -> DataFrame:
    """Regroup chunks into record-aligned segments: task_id, 0-based segment_no and the unvalidated string `content`."""
    content = F.col("content")
    split_offset = F.col("cut")

    def build_fragment(segment_no: Column, data: Column) -> Column:
        return F.struct(
            segment_no.alias("segment_no"), data.cast("string").alias("piece")
        )

    head = build_fragment(
        F.col("starts_in"), F.coalesce(F.substring(content, 1, split_offset), content)
    )
    tail = build_fragment(F.col("starts_in") + 1, F.substr(content, split_offset + 1))
    # collect_set deduplicates repeated copies of a chunk map-side, before the shuffle.
    sorted_fragments = F.sort_array(
        F.collect_set(F.struct("chunk_no", "piece"))
    ).getField("piece")
    return (
        chunks.join(_cuts(tasks, chunks).hint("shuffle_hash"), CHUNK_KEY)
        .select("task_id", "chunk_no", F.inline(F.array(head, tail)))
        .filter(F.col("piece").isNotNull())
        .groupBy("task_id", "segment_no")
        .agg(F.array_join(sorted_fragments, "").alias("content"))
    )


def _validate_segments(segments: DataFrame) -> DataFrame:
    """Return each segment's `text` (null if invalid UTF-8) and the record statistics needed for the task outcome."""
    content = F.col("content")
    body = F.when(F.col("segment_no") == 0, strip_byte_order_mark(content)).otherwise(
        content
    )
    widths = F.transform(
        split_records(F.col("text")), lambda record: F.array_size(split_fields(record))
    )
    remaining_widths = F.slice("widths", 2, F.array_size("widths"))
    return (
        segments.withColumns(
            {"n_bytes": F.octet_length(content), "text": F.try_validate_utf8(body)}
        )
        .withColumn("widths", widths)
        .select(
            "task_id",
            "segment_no",
            "n_bytes",
            "text",
            F.array_size("widths").alias("n_records"),
            F.isnull("text").alias("bad_encoding"),
            F.exists("widths", F.isnull).alias("bad_csv"),
            F.get("widths", 0).alias("first_width"),
            F.array_min(remaining_widths).alias("min_width"),
            F.array_max(remaining_widths).alias("max_width"),
        )
    )


def _compute_task_outcomes(tasks: DataFrame, segments: DataFrame) -> DataFrame:
    # A segment's first record is a data record, except in the file's first non-empty segment, where it is the header.
    header_segment = F.min(F.when(F.col("n_records") > 0, F.col("segment_no"))).over(
        Window.partitionBy("task_id")
    )
    file_stats = (
        segments.drop("text")
        .withColumn(
            "first_width",
            F.when(F.col("segment_no") > header_segment, F.col("first_width")),
        )
        .groupBy("task_id")
        .agg(
            F.sum("n_bytes").alias("n_bytes"),
            F.greatest(F.sum("n_records") - 1, F.lit(0)).alias("_n_records"),
            F.bool_or("bad_encoding").alias("_bad_encoding"),
            F.bool_or("bad_csv").alias("_bad_csv"),
            F.min(F.least("first_width", "min_width")).alias("_min_width"),
            F.max(F.greatest("first_width", "max_width")).alias("_max_width"),
        )
    )
    expected_width = F.array_size("header_names")
    outcome = (
        F.when(~F.col("task_state").eqNullSafe(COMPLETE), "not_complete")
        .when(~_has_metadata(), "no_metadata")
        .when(F.col("n_bytes").isNull(), "missing_chunk")
        .when(F.col("_bad_encoding"), "bad_encoding")
        .when(F.col("_bad_csv"), "bad_csv")
        .when(
            (F.col("_min_width") != expected_width)
            | (F.col("_max_width") != expected_width),
            "wrong_width",
        )
        .otherwise(OK)
    )
    n_records = F.when(outcome == OK, F.col("_n_records"))
    return tasks.join(file_stats, "task_id", "left").select(
        *tasks.columns,
        outcome.alias("outcome"),
        "n_bytes",
        n_records.alias("n_records"),
    )
