"""Declared schemas and readers of the landed operational feeds.

Every feed is read with the declared types of the columns that its files have.
A column that the files lack stays absent, so the cleaners and checks can tell
it from one full of NULLs, and a retyped column fails at the scan.  Parquet is the
default landing format; CSV landing folders are read with the same types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, I, L, D, B, TS = (T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(),
                     T.BooleanType(), T.TimestampType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LINEAGE = (("source_file", S), ("landed_at", TS))

SCHEMAS: dict[str, T.StructType] = {
    "security_logs": _schema(
        ("event_id", S), ("event_type", S), ("user_email", S), ("source_ip", S), ("region", S),
        ("event_time", S), ("success", S), ("risk_score", I), ("device_type", S), *LINEAGE),
    "order_feed": _schema(
        ("order_id", S), ("customer_id", S), ("service_name", S), ("order_status", S),
        ("amount", D), ("currency", S), ("region", S), ("created_at", S), ("updated_at", S),
        ("payment_method", S), ("is_priority_order", B), *LINEAGE),
    "pipeline_logs": _schema(
        ("run_id", S), ("pipeline_name", S), ("region", S), ("status", S), ("start_time", S),
        ("end_time", S), ("duration_seconds", I), ("records_processed", L),
        ("error_message", S), ("trigger_type", S), *LINEAGE),
    "admin_events": _schema(
        ("admin_event_id", S), ("admin_user", S), ("action", S), ("target_service", S),
        ("region", S), ("event_time", S), ("change_summary", S), ("risk_level", S),
        ("source_ip", S), *LINEAGE),
    "api_token_events": _schema(
        ("token_event_id", S), ("token_id", S), ("event_type", S), ("service_name", S),
        ("user_email", S), ("region", S), ("event_time", S), ("source_ip", S),
        ("risk_level", S), ("status", S)),
    "warehouse_exports": _schema(
        ("export_id", S), ("export_type", S), ("dataset_name", S), ("user_email", S),
        ("region", S), ("export_time", S), ("rows_exported", I), ("file_size_mb", D),
        ("destination", S), ("status", S), ("risk_level", S)),
    "query_history": _schema(
        ("question_id", L), ("question", S), ("answer", S), ("sources_used", S),
        ("asked_at", TS), ("response_time_ms", I)),
    "evidence_chunks": _schema(("chunk_id", L), ("doc_id", S), ("source", S), ("chunk_index", I),
                               ("chunk_text", S), ("embedding", T.ArrayType(T.FloatType()))),
    "question_vectors": _schema(("question_id", L), ("embedding", T.ArrayType(T.FloatType()))),
    "playbooks": _schema(("playbook_id", L), ("path", S), ("title", S), ("body", S)),
}

# The four feeds landed as hourly files, with the dataset name used in reports
# and the id column of each.
LANDED_FEEDS = (
    ("order_feed", "orders", "order_id"),
    ("security_logs", "security_logs", "event_id"),
    ("admin_events", "admin_events", "admin_event_id"),
    ("pipeline_logs", "pipeline_logs", "run_id"),
)


def landed_types(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> dict[str, str]:
    """The columns that the table's files have, and their types.

    Only file footers or header lines are read.  CSV holds text, so its columns
    count as having their declared types.
    """
    path = f"{root.rstrip('/')}/{name}.{fmt}"
    if fmt == "csv":
        declared = {f.name: f.dataType.simpleString() for f in SCHEMAS[name].fields}
        return {c: declared.get(c, "string") for c in spark.read.options(header=True).csv(path).columns}
    return {f.name: f.dataType.simpleString().removesuffix("_ntz")
            for f in spark.read.format(fmt).load(path).schema.fields}


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read ``<root>/<name>.<fmt>`` (a file or folder) with its declared types.

    Declared columns that the files lack are absent from the result.
    """
    path = f"{root.rstrip('/')}/{name}.{fmt}"
    landed = landed_types(spark, root, name, fmt)
    if fmt == "csv":  # columns are matched by position, so the header decides their order
        declared = {f.name: f for f in SCHEMAS[name].fields}
        schema = T.StructType([declared.get(c, T.StructField(c, S)) for c in landed])
    else:
        schema = T.StructType([f for f in SCHEMAS[name].fields if f.name in landed])
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.options(header=True, mode="PERMISSIVE").csv(path)
    return reader.format(fmt).load(path)


def with_absent_columns(df: DataFrame, name: str) -> DataFrame:
    """``df`` with the declared columns of table ``name`` that it lacks, full of NULLs."""
    return df.withColumns({f.name: F.lit(None).cast(f.dataType) for f in SCHEMAS[name].fields
                           if f.name not in df.columns})


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV folder with a header; empty fields become NULL.

    Without a schema the types are inferred, which costs an extra pass over
    the files; production jobs pass the declared schema.
    """
    reader = spark.read.options(header=True, mode="PERMISSIVE")
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


class Feeds:
    """Lazy access to all tables of one data folder, each read once per plan.

    ``landed_until`` leaves out rows of the landed feeds that arrived later.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet",
                 landed_until: str | None = None):
        self.spark, self.root, self.fmt, self.landed_until = spark, root, fmt, landed_until
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            table = read_table(self.spark, self.root, name, self.fmt)
            if self.landed_until and "landed_at" in table.columns:
                table = table.filter(F.col("landed_at") <= F.to_timestamp(F.lit(self.landed_until)))
            self._cache[name] = table
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def types(self, name: str) -> dict[str, str]:
        """Column types as the table's files have them."""
        return landed_types(self.spark, self.root, name, self.fmt)
