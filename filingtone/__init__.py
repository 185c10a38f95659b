"""Text and financial features of annual reports, for bankruptcy research on Spark.

The package is layered: ``functions`` (column expressions), ``operators`` and ``models`` (DataFrame transformations),
``sources`` (file and table I/O), ``jobs`` and ``streaming`` (end-to-end jobs), and ``plans`` (named
queries over a data directory).
"""

__version__ = "0.1.0"
