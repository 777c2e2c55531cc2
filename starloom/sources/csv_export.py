"""Reading the order-line export straight from its CSV files.

The files are Latin-1 with a header row. Every field is read as text; missing-value tokens become
NULL; the header titles are normalized to column names; then each known column is cast to its
source type. File order is kept as three position columns taken at the scan: the file path, the
start of the file split and the row's position within the split, so "the last line" of a key is the
greatest (path, split start, position) even when a file is read by several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.names import normalize_header
from starloom.sources.tables import SOURCE_COLUMN_NAMES, SOURCE_TYPES

CSV_POSITION = ("source_file", "source_block", "source_row")


def clean_columns(df: DataFrame) -> DataFrame:
    """Rename columns by the header rule; two titles that normalize to one name are an error."""
    names = [normalize_header(c) for c in df.columns]
    seen: dict[str, str] = {}
    for original, name in zip(df.columns, names):
        if name in seen:
            raise ValueError(f"columns {seen[name]!r} and {original!r} both normalize to {name!r}")
        seen[name] = original
    return df.toDF(*names)


# Field texts that the export's writer uses for missing values, besides the empty field.
EXPORT_NULL_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL",
    "NaN", "None", "n/a", "nan", "null",
)


def read_export_csv(spark: SparkSession, path: str, encoding: str = "ISO-8859-1", multi_line: bool = False) -> DataFrame:
    """The export's CSV files as typed order-line rows with their file position.

    Text stays as it is, edge spaces included. ``multi_line`` allows quoted fields with line breaks, at
    the price of reading each file in one task; it is off by default so large files are split across tasks.
    """
    raw = (
        spark.read.option("header", True)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("inferSchema", False)
        .option("lineSep", "\n")
        .option("recursiveFileLookup", True)
        .option("nullValue", "NULL")
        .option("emptyValue", "")
        .csv(path)
        .select("*", "_metadata.file_path", "_metadata.file_block_start")
    )
    positioned = raw.withColumns({
        "source_file": F.col("file_path"),
        "source_block": F.col("file_block_start"),
        "source_row": F.monotonically_increasing_id(),
    }).drop("file_path", "file_block_start")
    cleaned = clean_columns(positioned)
    present = set(cleaned.columns)

    def typed(name: str):
        if name not in present:
            return F.lit(None).cast(SOURCE_TYPES[name]).alias(name)
        col = F.col(f"`{name}`")
        return F.when(~col.isin("", *EXPORT_NULL_TOKENS), col).cast(SOURCE_TYPES.get(name, "string")).alias(name)

    # Source columns first, in source order (a column the files lack is NULL), then any other
    # columns as text, then the file position.
    extras = [c for c in cleaned.columns if c not in SOURCE_TYPES and c not in CSV_POSITION]
    return cleaned.select(*[typed(n) for n in SOURCE_COLUMN_NAMES], *[typed(n) for n in extras], *CSV_POSITION)
