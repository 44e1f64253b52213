"""Review files: delimited text a spreadsheet opens safely and that reads back identically."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Leading characters a spreadsheet would evaluate as a formula.
FORMULA_LEAD = "^[=+\\-@]"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}
# The writer leaves NULL as an empty field and writes an empty string as "";
# the reader keeps "" as an empty string and reads only the empty field as NULL
# (its own NULL marker is a control character that text never consists of).
READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": "", "nullValue": "\u0001"}


def guard_formulas(df: DataFrame, formula_cols: tuple[str, ...] = ()) -> DataFrame:
    """Prefix ``'`` to text starting with ``=``, ``+``, ``-`` or ``@``, except in live formula columns."""
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, StringType) and field.name not in formula_cols:
            c = F.when(c.rlike(FORMULA_LEAD), F.concat(F.lit("'"), c)).otherwise(c).alias(field.name)
        out.append(c)
    return df.select(*out)


def review_export(spark: SparkSession, rows: DataFrame, path: str,
                  formula_cols: tuple[str, ...] = ()) -> DataFrame:
    """Write ``rows`` (already ordered and numbered) as CSV at ``path`` and return it read back.

    Empty strings are written quoted and NULLs as empty fields, so both survive
    the round trip; multi-line texts and quotes are quoted and escaped.
    """
    safe = guard_formulas(rows, formula_cols)
    safe.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    schema: StructType = safe.schema
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
