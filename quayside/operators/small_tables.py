"""Transfer small, bounded results between Spark and the driver. Arrow avoids time zone shifts in timestamps."""

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.operators.conform import as_schema
from quayside.storage import materialize

MAX_BROADCAST_ROWS = 10_000
MAX_BROADCAST_BYTES = 16 * 1024**2


def collect_bounded(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> tuple[pa.Table, bool]:
    """Collect up to `max_rows` + 1 rows, and report whether the result is complete and small enough to broadcast."""
    collected = df.limit(max_rows + 1).toArrow()
    return (
        collected,
        collected.num_rows <= max_rows and collected.nbytes <= MAX_BROADCAST_BYTES,
    )


def map_pages(
    df: DataFrame,
    func: Callable[[list[dict]], DataFrame],
    page_size: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Apply `func` to `df` in pages of at most `page_size` rows and union the results.

    `func` is called once even if `df` is empty. With multiple pages, each result is materialized before the next
    page is read, so neither rows nor query plans accumulate on the driver.
    """
    collected = df.limit(page_size + 1).toArrow()
    if collected.num_rows <= page_size:
        return func(collected.to_pylist())
    page_column = F.call_function(
        "div", F.monotonically_increasing_id(), F.lit(page_size)
    ).alias("page")
    paged_df = materialize(
        df.select(F.struct("*").alias("row"), page_column), "pages", "page"
    )
    page_ids = (
        row.page
        for row in paged_df.select("page").distinct().sort("page").toLocalIterator()
    )
    pages = (
        paged_df.where(F.col("page") == page_id).select("row.*").toArrow().to_pylist()
        for page_id in page_ids
    )
    return union_balanced([materialize(func(page), "page-result") for page in pages])


def union_balanced(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames as a balanced tree, which keeps planning time near linear in the number of inputs."""
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_balanced(dfs[:middle]).union(union_balanced(dfs[middle:]))


def collect_aggregates(df: DataFrame, *aggregates: Column) -> list:
    """Compute `aggregates` over all rows and return them as Python values."""
    return [column[0].as_py() for column in df.agg(*aggregates).toArrow().columns]


def from_records(
    spark: SparkSession, records: Sequence[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from local records. Spark knows its size and never recomputes it."""
    schema = as_schema(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
