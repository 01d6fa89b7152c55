"""Synthetic page visits for load-testing the traffic job."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

DEFAULT_NUM_PAGES = 100
DEFAULT_VISITS_PER_SECOND = 100


def random_page(
    visit_id: Column | str, num_pages: int = DEFAULT_NUM_PAGES, seed: int = 0
) -> Column:
    """Pick a page uniformly from 1 to ``num_pages`` by hashing the id and seed, so retries are deterministic."""
    return (pmod(xxhash64(lit(seed), visit_id), lit(num_pages)) + 1).cast("int")


def generate_visit_stream(
    spark: SparkSession,
    per_second: int = DEFAULT_VISITS_PER_SECOND,
    num_pages: int = DEFAULT_NUM_PAGES,
    seed: int = 0,
) -> DataFrame:
    """Generate an unbounded stream of visits to random pages, timestamped with the current time."""
    rate_df = spark.readStream.format("rate").option("rowsPerSecond", per_second).load()
    page = random_page("value", num_pages, seed).cast("bigint")
    return rate_df.select(
        col("value").alias("visit_id"), col("timestamp").alias("ts"), page.alias("page")
    )
