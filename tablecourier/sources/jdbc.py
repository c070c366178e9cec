"""JDBC query reads with driver, URL and credentials given at run time.

With a numeric partition column and bounds, Spark issues one range query per
partition; otherwise the single result stream is spread over ``spread`` partitions
by a round-robin repartition so later stages run on many workers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_query_scan(spark: SparkSession, url: str, driver: str, query: str, user: str | None = None,
                    password: str | None = None, properties: dict | None = None,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None,
                    spread: int | None = None, fetch_size: int = 1000) -> DataFrame:
    """Rows of ``query`` (passed to the database unparsed)."""
    reader = spark.read.format("jdbc").option("url", url).option("driver", driver) \
        .option("fetchsize", fetch_size)
    if user is not None:
        reader = reader.option("user", user)
    if password is not None:
        reader = reader.option("password", password)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        df = reader.option("dbtable", f"({query}) q").option("partitionColumn", partition_column) \
            .option("lowerBound", lower_bound).option("upperBound", upper_bound) \
            .option("numPartitions", num_partitions or spark.sparkContext.defaultParallelism).load()
        return df
    df = reader.option("query", query).load()
    return df.repartition(spread or spark.sparkContext.defaultParallelism)
