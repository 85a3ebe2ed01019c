"""Raw input tables: declared schemas and checked readers.

A reader fails when a declared column is missing or has another type, and
keeps any extra columns so user hooks can read them.  Only the columns a job
selects are read from Parquet: Spark prunes the rest at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CHECKOUT_CONTEXT = T.ArrayType(T.StructType([
    T.StructField("cart_value", T.DoubleType()),
    T.StructField("coupon", T.StringType()),
    T.StructField("item_count", T.IntegerType()),
]))

WEB_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("app_id", T.StringType()),
    T.StructField("collector_tstamp", T.TimestampType()),
    T.StructField("derived_tstamp", T.TimestampType()),
    T.StructField("event", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("domain_userid", T.StringType()),
    T.StructField("domain_sessionid", T.StringType()),
    T.StructField("domain_sessionidx", T.IntegerType()),
    T.StructField("page_urlhost", T.StringType()),
    T.StructField("page_urlpath", T.StringType()),
    T.StructField("page_urlquery", T.StringType()),
    T.StructField("refr_urlhost", T.StringType()),
    T.StructField("refr_urlpath", T.StringType()),
    T.StructField("mkt_medium", T.StringType()),
    T.StructField("mkt_source", T.StringType()),
    T.StructField("mkt_campaign", T.StringType()),
    T.StructField("tr_orderid", T.StringType()),
    T.StructField("tr_total", T.DoubleType()),
    T.StructField("tr_currency", T.StringType()),
    T.StructField("checkout_ctx", CHECKOUT_CONTEXT),
    T.StructField("useragent", T.StringType()),
])

USER_MAPPING_SCHEMA = T.StructType([
    T.StructField("domain_userid", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("start_tstamp", T.TimestampType()),
])

CHANNEL_COSTS_SCHEMA = T.StructType([
    T.StructField("cost_id", T.LongType()),
    T.StructField("cost_date", T.DateType()),
    T.StructField("mkt_medium", T.StringType()),
    T.StructField("mkt_source", T.StringType()),
    T.StructField("mkt_campaign", T.StringType()),
    T.StructField("spend", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampType()),
])

PLANNED_SPEND_SCHEMA = T.StructType([
    T.StructField("channel", T.StringType()),
    T.StructField("spend", T.DoubleType()),
])

SCHEMAS = {
    "web_events": WEB_EVENTS_SCHEMA,
    "user_mapping": USER_MAPPING_SCHEMA,
    "channel_costs": CHANNEL_COSTS_SCHEMA,
    "planned_spend": PLANNED_SPEND_SCHEMA,
}


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def check_schema(df: DataFrame, declared: T.StructType, name: str = "table") -> DataFrame:
    """Fail on a missing or mistyped declared column; keep extra columns."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(f"column {field.name} is {actual[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a raw table from a Parquet path and check it against its schema."""
    return check_schema(spark.read.parquet(location), SCHEMAS[name], name)


def table_path(base_dir: str, name: str) -> str:
    """Where a raw table lies in a folder holding one Parquet file per table."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _file_system(spark: SparkSession, location: str):
    """The Hadoop file system that holds a location, and its path there."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def table_bytes(spark: SparkSession, base_dir: str, name: str) -> int:
    """Size of a raw table's files."""
    fs, path = _file_system(spark, table_path(base_dir, name))
    return fs.getContentSummary(path).getLength()


def table_files(spark: SparkSession, base_dir: str, name: str) -> tuple[str, str]:
    """Where a stream finds a raw table's files: a path and a pattern of their names.

    A table is one Parquet file or a folder of them. The folder's files are
    matched one by one, since matches are sorted: files of the same time arrive
    in the order of their names.
    """
    fs, path = _file_system(spark, table_path(base_dir, name))
    if fs.exists(path) and fs.getFileStatus(path).isDirectory():
        return f"{table_path(base_dir, name)}/*", "*"
    return base_dir, f"{name}.parquet"


def read_web_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, table_path(base_dir, "web_events"), "web_events")


def read_user_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, table_path(base_dir, "user_mapping"), "user_mapping")


def read_channel_costs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, table_path(base_dir, "channel_costs"), "channel_costs")


def read_planned_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, table_path(base_dir, "planned_spend"), "planned_spend")
