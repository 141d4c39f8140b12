"""CSV files as delivered: read with or without declared types, and profiled to notice a changed delivery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillpoint.functions.time import parse_date
from tillpoint.sources.files import CSV_OPTIONS

# Text that pandas-style CSV readers treat as missing, kept for files produced that way.
NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]
# Missing values that a profile counts, beside empty fields.
MISSING_TOKENS = ("NA", "N/A", "NaN", "nan", "NULL", "null", "None")
SOURCE_ORDER = "_source_order"
# A field without quotes and text is null, one with quotes and no text is an empty text.
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "emptyValue": "", "mode": "FAILFAST"}


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", CSV_OPTIONS["lineSep"]).text(path)


def _odd_quotes() -> Column:
    """1 for a line with an odd number of quotes.  There are such lines only where a quoted field holds a line break."""
    return (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))) % 2


def breaks_lines(spark: SparkSession, path: str) -> bool:
    """Whether a quoted field of these CSV files holds a line break."""
    return _lines(spark, path).agg(F.max(_odd_quotes())).first()[0] == 1


def count_records(spark: SparkSession, path: str) -> int | None:
    """The records of these header CSV files, or None where a quoted field holds a line break, so that lines do not tell.

    As in the CSV reader, blank lines do not count, nor does the first other line of each file, its header.
    """
    files = (_lines(spark, path).where(F.col("value").rlike(r"[^\x00-\x20]")).groupBy("_metadata.file_path")
             .agg((F.count("*") - 1).alias("records"), F.max(_odd_quotes()).alias("odd")))
    found = files.agg(F.coalesce(F.sum("records"), F.lit(0)).alias("records"), F.max("odd").alias("odd")).first()
    return None if found.odd == 1 else found.records


def read_text_csv(spark: SparkSession, path: str, multiline: bool = True, broken: bool | None = None) -> DataFrame:
    """A header CSV with every field as text.

    ``multiline`` allows line breaks in quoted fields.  Where there are any, each file is read in one task; all other
    files are split.  ``broken`` tells whether there are any; without it, the files are searched for them.
    """
    whole = multiline and (breaks_lines(spark, path) if broken is None else broken)
    return spark.read.options(**READ_OPTIONS).option("multiLine", str(whole).lower()).csv(path)


def _form(text: Column) -> Column:
    """What a field looks like: 0 whole number, 1 number, 2 date, 3 timestamp, 4 any other text."""
    return (F.when(text.rlike(r"^-?[0-9]+\z") & text.try_cast("bigint").isNotNull(), 0)
            .when(text.rlike(r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)\z"), 1)
            .when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & text.try_cast("date").isNotNull(), 2)
            .when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z")
                  & text.try_cast("timestamp_ntz").isNotNull(), 3)
            .otherwise(4))


def profile_columns(text: DataFrame, missing_tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """``column_name, inferred_type, missing_values`` of a table of text columns, in one pass.

    Missing values have no say in the type; a column without any other is a string.
    """
    def cell(name: str) -> Column:
        c = F.col(f"`{name}`")
        missing = c.isNull() | c.isin("", *missing_tokens)
        form = F.when(~missing, _form(c))
        low, high = F.min(form), F.max(form)
        kind = (F.when(high == 0, "bigint").when(high == 1, "double").when((low == 2) & (high == 2), "date")
                .when((low == 3) & (high == 3), "timestamp").otherwise("string"))
        return F.struct(F.lit(name).alias("column_name"), kind.alias("inferred_type"), F.count_if(missing).alias("missing_values"))

    return text.agg(F.array(*(cell(c) for c in text.columns)).alias("cells")).select(F.inline("cells"))


def read_landing_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
                     date_cols: Sequence[str] = (), na_tokens: Sequence[str] = NA_TOKENS,
                     multiline: bool = False, broken: bool | None = None) -> DataFrame:
    """Read a header CSV from a landing area, with its line order captured.

    The missing-value tokens become null, and the text is cast to ``schema``
    (malformed values raise) or, without a schema, to the types that
    :func:`profile_columns` finds.  ``date_cols`` are parsed
    as dates.  ``_source_order`` (file path, split start, position) orders
    rows as they stand in the files, so "first occurrence" rules stay exact
    when a large file is read as many splits.  ``multiline`` accepts quoted
    line breaks; files that hold any are read in one task each (``broken``: see :func:`read_text_csv`).  A missing path raises.
    """
    raw = read_text_csv(spark, path, multiline, broken)
    if schema is None:
        types = {"timestamp": "timestamp_ntz"}
        found = profile_columns(raw, na_tokens).collect()
        target = {r.column_name: types.get(r.inferred_type, r.inferred_type) for r in found}
    else:
        target = {f.name: f.dataType for f in schema.fields}
    order = F.struct(F.col("_metadata.file_path"), F.col("_metadata.file_block_start"),
                     F.monotonically_increasing_id())
    cols = []
    for name, kind in target.items():
        c = F.col(f"`{name}`")
        text = F.when(~c.isin(*na_tokens), c) if na_tokens else c
        cols.append((parse_date(text) if name in date_cols else text.cast(kind)).alias(name))
    return raw.select(*cols, order.alias(SOURCE_ORDER))
