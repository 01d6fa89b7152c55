"""Console sink for previewing batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.session import new_scratch_path


def preview(df: DataFrame, num_rows: int = 20) -> StreamingQuery | None:
    """Print the first ``num_rows`` rows of ``df`` without truncating values.

    For a streaming DataFrame, start and return a query that prints each micro-batch's updated rows.
    """
    if not df.isStreaming:
        df.show(num_rows, truncate=False)
        return None
    writer = df.writeStream.outputMode("update").format("console")
    return writer.start(
        numRows=num_rows,
        truncate=False,
        checkpointLocation=new_scratch_path(df.sparkSession),
    )
