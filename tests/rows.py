"""Small hand-built landed rows for edge tests. All values are made up for the tests."""

from pyspark.sql import SparkSession

from tidewatch.sources.feeds import SCHEMAS

LANDED = "2026-05-25 00:00:00"


def landed(spark: SparkSession, table: str, rows: list[dict]):
    """A landed table from partial rows; missing columns are NULL, lineage is filled."""
    import datetime as dt
    schema = SCHEMAS[table]
    full = []
    for i, r in enumerate(rows):
        r = dict(r)
        if "source_file" in schema.names:
            r.setdefault("source_file", f"landing/{table}/2026-05-25/{table}_0000_c000.csv")
            r.setdefault("landed_at", dt.datetime(2026, 5, 25))
        full.append(tuple(r.get(n) for n in schema.names))
    return spark.createDataFrame(full, schema)
