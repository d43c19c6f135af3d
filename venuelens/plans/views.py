"""Ad hoc lookups and SQL queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.sources.literals import create_literal_df
from venuelens.sources.tables import Database


def look_up_user(
    spark: SparkSession, data_dir: str, table: str, user_id: str
) -> DataFrame:
    """Return one user's rows from 'users', 'recommendations', 'recommendations_checkin' or any table keyed by user.

    For published tables, only the partition for the user's bucket is read.
    """
    lookup_keys = create_literal_df(spark, [(user_id,)], "user_id string")
    return (
        Database(spark, data_dir)
        .look_up(table, lookup_keys)
        .filter(F.col("user_id") == F.lit(user_id))
    )


def run_sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Register every Parquet table in ``data_dir`` as a temp view and run a Spark SQL query."""
    data = Database(spark, data_dir)
    for name in data.names():
        data.read(name, as_stored=True).createOrReplaceTempView(name)
    return spark.sql(statement)
