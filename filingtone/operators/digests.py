"""Checksums for detecting whether a table has changed since a job started."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, to_json, xxhash64


def table_digest(df: DataFrame) -> str:
    """Return a short checksum of the column names and rows, independent of row order and partitioning."""
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(38,0)")
    n_rows, hash_sum = df.agg(count("*"), F.sum(row_hash)).first()
    return f"{n_rows}-{int(hash_sum or 0) % (1 << 64):016x}"
