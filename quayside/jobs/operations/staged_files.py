"""Export file statistics from past runs using a custom mark provider, source, mapper and sink."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, StructField

from quayside.jobs.warehouse import make_prod_audit, read_source
from quayside.operators.marks import MarkRule, extract_per_mark
from quayside.plans.load import run_load
from quayside.storage import new_scratch_path


def environments(runs: DataFrame) -> DataFrame:
    """Mark provider: return one mark per environment."""
    return runs.select("source_env").distinct()


def staged_files(runs: DataFrame, marks: DataFrame) -> DataFrame:
    """Source: return one row per file staged by the runs in each mark's environment."""
    return (
        extract_per_mark(runs, marks, MarkRule(keys=["source_env"]))
        .select("run_id", "source_env", F.explode("batches").alias("file"))
        .filter(F.col("file").isNotNull())
        .select(
            "run_id", "source_env", "file.file_no", "file.n_rows", "file.size_bytes"
        )
    )


def prefixed(field: StructField) -> StructField:
    """Mapper: prefix the column name with src_ and map integer types to decimal."""
    data_type = (
        DecimalType(19, 0)
        if isinstance(field.dataType, IntegralType)
        else field.dataType
    )
    return StructField(f"src_{field.name}", data_type)


def json_lines(folder: str, rows: DataFrame) -> dict:
    """Sink: write the rows as JSON Lines and return the path and schema needed to read them back."""
    rows.write.json(folder)
    return {"path": folder, "schema": rows.schema}


def custom_stage_load(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export staged file statistics from past runs as JSON Lines using custom stages, and read them back."""
    runs = read_source(spark, data_dir, "load_runs")
    report = run_load(
        partial(staged_files, runs),
        partial(json_lines, folder or new_scratch_path(spark, "staged-files")),
        marks=partial(environments, runs),
        mapper=prefixed,
        audit=make_prod_audit("custom"),
    )
    return spark.read.json(**report.result)
