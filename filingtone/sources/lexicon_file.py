"""Reader for the finance lexicon in its published format: a CSV file with the word in the first column."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import IntegerType

from filingtone.functions.cells import named, cast_cell
from filingtone.layout import CATEGORIES
from filingtone.sources.csv_files import CSV_DIALECT


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Read a lexicon CSV file as a ``tone_lexicon`` table.

    Category headers are matched case-insensitively, extra columns are ignored, and missing categories default to 0.
    """
    df = spark.read.options(**CSV_DIALECT).csv(path, multiLine=True)
    word_header, *other_headers = df.columns
    int_columns = {
        header.lower(): cast_cell(named(header), IntegerType())
        for header in other_headers
    }
    return df.select(
        named(word_header).alias("word"),
        *(int_columns.get(c, lit(0)).alias(c) for c in CATEGORIES)
    )
