"""Match CSV files in and out.

Files are read by header with every column as text, and typed afterwards by
name, so files with different column orders cannot be mixed up by position.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from matchflow.schemas import MATCH_COLUMNS

# Quote and escape settings shared by reader and writer, so that quotes
# inside names survive a round trip.
_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8"}
# A null marker no real field holds, so that only unquoted empty fields read as NULL.
_NO_NULL_TEXT = "\u0000"


def read_match_csv(spark: SparkSession, paths: str | Iterable[str],
                   base: str | None = None, multi_line: bool = False) -> DataFrame:
    """Read match CSV files by header, all columns as text.

    ``multi_line`` keeps line breaks inside quoted fields.  Each file is then read
    by one task, so leave it off for large files without such fields.

    ``source_file`` records the file each row came from, relative to
    ``base`` when the file lies under it (``history/<league>/results_2003.csv``),
    so that rules keyed on file names, such as repairing files written with
    swapped columns, work the same on files and on stored tables.  A missing
    path is an error (Spark raises it when the files are listed).  Columns
    absent from a file are NULL.

    Spark takes one header per read, so each path (a file, or a folder tree
    read recursively) must hold files of one column layout; paths with
    different layouts are read separately and combined by column name.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    # An unquoted empty field is NULL and a quoted one ("") an empty text, so
    # NULL and empty names survive a round trip as themselves.
    reader = spark.read.options(**_CSV_OPTIONS).option("inferSchema", "false") \
        .option("nullValue", _NO_NULL_TEXT).option("emptyValue", "") \
        .option("recursiveFileLookup", "true") \
        .option("multiLine", str(multi_line).lower()).option("mode", "PERMISSIVE")
    frames = [reader.csv(p).withColumn("source_file", _relative(F.col("_metadata.file_path"), base))
              for p in paths]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    for name in MATCH_COLUMNS:
        if name not in out.columns:
            out = out.withColumn(name, F.lit(None).cast("string"))
    return out.select("source_file", *MATCH_COLUMNS, *[c for c in out.columns
                                                       if c not in MATCH_COLUMNS and c != "source_file"])


def read_csv_records(spark: SparkSession, path: str, record: str = "damaged_record") -> DataFrame:
    """Every record below ``path`` by its header, all columns as text.

    A record with more or fewer fields than its header has its raw text in ``record``, which is
    NULL for intact ones.  NULL, empty text, spaces and line breaks inside quotes are kept.
    All files below ``path`` must have the same header; another one is an error, as is a
    missing path.
    """
    reader = spark.read.options(**_CSV_OPTIONS).option("nullValue", _NO_NULL_TEXT).option("emptyValue", "") \
        .option("recursiveFileLookup", "true").option("multiLine", "true")
    names = reader.csv(path).columns
    schema = StructType([StructField(name, StringType()) for name in [*names, record]])
    return reader.schema(schema).option("mode", "PERMISSIVE").option("enforceSchema", "false") \
        .option("columnNameOfCorruptRecord", record).csv(path)


def _relative(path, base: str | None):
    """``path`` with everything up to and including ``base/`` removed, if present."""
    if not base:
        return path
    # Spark gives file paths as URLs, where only the plus sign stands for itself.
    path = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    marker = base.rstrip("/") + "/"
    at = F.instr(path, marker)
    return F.when(at > 0, F.substr(path, at + F.lit(len(marker)))).otherwise(path)


def write_match_csv(matches: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """Write matches as UTF-8 CSV with a header, in a fixed column order.

    Dates are written ``yyyy-MM-dd``.  The output folder is replaced.  Texts
    keep their leading and trailing spaces.
    """
    cols = columns or MATCH_COLUMNS
    (matches.select(*cols).write.mode("overwrite").options(**_CSV_OPTIONS)
     .option("dateFormat", "yyyy-MM-dd")
     .option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false")
     .csv(path))
