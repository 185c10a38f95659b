"""Input file discovery, including the empty and hidden files that Spark's file sources skip.

A scan returns no rows for an empty file, and the listing excludes names that start with a dot or an underscore.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_replace, replace, url_decode

from filingtone.sources.filesystem import copy_file, glob_files, qualify_path
from filingtone.workspace import new_scratch_folder

_COPY_PREFIX = "copy-"
_HIDDEN_FILE_PATTERN = r"(^|/)(\.[^/]*|_[^/=]*)$"


def normalize_uri(uri: Column | str) -> Column:
    """Normalize a file URI so that paths from listings, batch scans and streams compare equal."""
    return regexp_replace(uri, "^([^:]+):///", "$1:/")


def get_input_files(scan: DataFrame) -> DataFrame:
    """Return the ``file_path`` of every file Spark listed for a scan, including empty files."""
    spark = scan.sparkSession
    jvm = scan.sparkSession._jvm
    # Equivalent to ``scan.inputFiles()``, but stays in the JVM to avoid one Py4J call per path.
    listing = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    paths_rdd = spark._jsc.parallelize(
        jvm.scala.jdk.javaapi.CollectionConverters.asJava(listing)
    )
    dataset = spark._jsparkSession.createDataset(
        paths_rdd.rdd(), jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(dataset.toDF(), spark).select(
        normalize_uri("value").alias("file_path")
    )


@dataclass(frozen=True)
class Landed:
    """An input file, folder or glob pattern, with an optional staging folder (``copies``) for its hidden files."""

    spark: SparkSession
    root: str
    copies: str | None = None

    @classmethod
    def with_hidden(cls, spark: SparkSession, root: str, suffix: str) -> "Landed":
        """Include hidden files ending in ``suffix`` directly under ``root``, or ``root`` itself if it is a hidden file.

        Spark cannot read hidden files, so they are first copied to the shared scratch folder under visible names.
        """
        is_hidden = re.compile(_HIDDEN_FILE_PATTERN).search
        patterns = [f"{root}/[._]*{suffix}", *filter(is_hidden, [root])]
        hidden_paths = [
            path
            for pattern in patterns
            for path in glob_files(spark, pattern)
            if is_hidden(path)
        ]
        staging_folder = new_scratch_folder(spark, "visible") if hidden_paths else None
        for path in hidden_paths:
            copy_file(
                spark, path, f"{staging_folder}/{_COPY_PREFIX}{path.rpartition('/')[2]}"
            )
        return cls(spark, root, staging_folder)

    @property
    def paths(self) -> list[str]:
        """The input paths to pass to a Spark reader."""
        return [self.root, self.copies] if self.copies else [self.root]

    def relative(self, uri: Column | str) -> Column:
        """Return a file's original path relative to the root, or to the last folder before a wildcard or file name."""
        root = qualify_path(self.spark, self.root)
        literal_prefix = re.split(r"\*|%3F|%5B|%7B", root)[0]
        copies = (
            [f"{qualify_path(self.spark, self.copies)}/{_COPY_PREFIX}"]
            if self.copies
            else []
        )
        prefixes = "|".join(
            rf"\Q{prefix}\E"
            for prefix in [*copies, f"{root}/", f"{literal_prefix.rpartition('/')[0]}/"]
        )
        relative_path = regexp_replace(normalize_uri(uri), f"^(?:{prefixes})", "")
        return url_decode(replace(relative_path, lit("+"), lit("%2B")))
