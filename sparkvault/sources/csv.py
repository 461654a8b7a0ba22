"""Delimited text sources and sinks.

Feeds arrive as headed, delimited UTF-8 files.  Quoting follows RFC 4180:
a field is quoted with ``"`` when it holds the separator, a quote or a line
break, and inner quotes are doubled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Texts that pandas-style readers treat as missing, compared exactly.
MISSING_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
                  "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
                  "nan", "null")

_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _csv_options(sep: str, multiline: bool) -> dict:
    return {
        "header": "true", "sep": sep, "quote": '"', "escape": '"',
        "encoding": "UTF-8", "multiLine": str(multiline).lower(),
        "timestampNTZFormat": _TS_FORMAT, "timestampFormat": _TS_FORMAT,
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
        "mode": "FAILFAST",
    }


def sink_csv(df: DataFrame, path: str, sep: str = ";", file_rows: int = 1_000_000,
             compression: str = "none") -> None:
    """Write ``df`` as headed delimited files, replacing whatever ``path`` held.

    Files hold at most ``file_rows`` rows: a file with line breaks inside its
    fields is read back by one task.  For the same reason ``compression``, such as
    'gzip', costs no parallel reading; it makes files several times smaller.

    No row-index column is written; white space is kept; NULL is an empty
    field; fields holding the separator, a quote or a line break are quoted.
    """
    opts = _csv_options(sep, False)
    opts.pop("multiLine")
    opts.pop("mode")
    (df.write.mode("overwrite").options(**opts)
     .option("maxRecordsPerFile", str(file_rows)).option("quoteAll", "false").option("emptyValue", '""').option("nullValue", "")
     .option("compression", compression)
     .csv(path))


def _by_header(spark: SparkSession, path: str, names: Sequence[str], opts: dict,
               renamed: Mapping[str, str] | None = None) -> list[str]:
    """The file's own column order, after renaming; an unknown or missing column is an error."""
    header = spark.read.options(**opts).option("inferSchema", "false").csv(path).columns
    header = [(renamed or {}).get(name, name) for name in header]
    if sorted(header) != sorted(names):
        raise ValueError(f"columns {sorted(set(header) ^ set(names))} of {path} are unknown, missing or repeated")
    return header


def scan_feed(spark: SparkSession, path: str, schema: T.StructType, sep: str = ";",
              multiline: bool = True) -> DataFrame:
    """Read a headed delimited feed with its declared schema.

    Empty fields become NULL.  ``multiline`` keeps line breaks inside quoted
    fields; turn it off for files known to have none, so Spark can split
    large files across tasks.
    """
    opts = _csv_options(sep, multiline)
    header = _by_header(spark, path, schema.names, opts)
    return (spark.read.options(**opts).option("nullValue", "").option("emptyValue", "")
            .schema(T.StructType([schema[name] for name in header])).csv(path).select(*schema.names))


def scan_csv_tokens(spark: SparkSession, path: str, schema: T.StructType,
                    sep: str = ",", tokens: Sequence[str] = MISSING_TOKENS,
                    multiline: bool = True, renamed: Mapping[str, str] | None = None) -> DataFrame:
    """Read every field as text, turn missing-value tokens into NULL, then type.

    ``renamed`` maps headers of the file to the names in ``schema``.

    Comparison with the tokens is exact (case-sensitive, no trimming), so
    ``' NA'`` or ``'-'`` stay text.
    """
    opts = _csv_options(sep, multiline)
    as_text = T.StructType([T.StructField(name, T.StringType(), True)
                            for name in _by_header(spark, path, schema.names, opts, renamed)])
    raw = spark.read.options(**opts).schema(as_text).csv(path)
    cols = []
    for f in schema:
        c = F.col(f.name)
        text = F.when(~c.isin(*tokens), c)
        if isinstance(f.dataType, T.TimestampNTZType):
            typed = F.to_timestamp_ntz(text, F.lit(_TS_FORMAT))
        else:
            typed = text.cast(f.dataType)
        cols.append(typed.alias(f.name))
    return raw.select(*cols)
