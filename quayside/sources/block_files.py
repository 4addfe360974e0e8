"""Validate and parse CSV files that are too large for a single value and are stored as arbitrarily split blocks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions.csv_text import first_record
from quayside.sources.export_files import COMPLETE, realign_chunks
from quayside.sources.landed_csv import CheckedFiles, validate_files

_MALFORMED_CSV = '"'


def validate_block_files(
    blocks_df: DataFrame, schema: StructType | str
) -> CheckedFiles:
    """Apply `validate_files` to each file_id's `content` in block_no order, without concatenating whole files.

    Blocks are realigned into segments on record boundaries, and each segment is validated as a small file with the
    original header prepended. Duplicate blocks are ignored. Invalid UTF-8 is also reported with the reason bad_csv.
    """
    chunks_df = blocks_df.selectExpr(
        "file_id AS task_id", "string(block_no) AS chunk_id", "content"
    )
    empty_array = F.array().cast("array<string>")
    chunk_ids_df = blocks_df.groupBy(F.col("file_id").alias("task_id")).agg(
        F.sort_array(F.collect_set("block_no")).cast("array<string>").alias("chunk_ids")
    )
    tasks_df = chunk_ids_df.withColumns(
        {
            "task_state": F.lit(COMPLETE),
            "header_names": empty_array,
            "data_types": empty_array,
        }
    )
    segments_df = realign_chunks(tasks_df, chunks_df).withColumnRenamed(
        "task_id", "file_id"
    )

    # These windows process only the first record of each segment, not its full text.
    file_window = Window.partitionBy("file_id")
    record_offset = F.col("_n_before")
    preceding_window = file_window.orderBy("segment_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    metadata_df = segments_df.withColumn("first", first_record(F.col("text"))).select(
        "file_id",
        "segment_no",
        F.bool_or(F.col("bad_encoding") | F.col("bad_csv"))
        .over(file_window)
        .alias("is_broken"),
        F.first("first", ignorenulls=True).over(preceding_window).alias("header"),
        F.greatest(F.sum("n_records").over(preceding_window) - 1, F.lit(0)).alias(
            "_n_before"
        ),
    )
    filtered_metadata_df = metadata_df.filter(
        ~F.col("is_broken") | (F.col("segment_no") == 0)
    ).hint("shuffle_hash")
    content = F.when(F.col("is_broken"), _MALFORMED_CSV).otherwise(
        F.concat_ws("\n", "header", "text")
    )
    joined_df = segments_df.select("file_id", "segment_no", "text").join(
        filtered_metadata_df, ["file_id", "segment_no"]
    )
    validation_result = validate_files(
        joined_df.withColumn("content", content), schema, ["file_id", "_n_before"]
    )
    records_df = validation_result.records.withColumn(
        "record_no", F.col("record_no") + record_offset
    ).drop("_n_before")
    return CheckedFiles(records_df, ["file_id"], validation_result.schema)
