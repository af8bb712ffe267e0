"""Land CSV exports whose headers change and whose records may be damaged.

Every file is read by its own header, so columns may come in any order, be missing or be new. A
record that does not fit goes to quarantine with its file and its text; the others load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantledger.sources.feeds import ABSENT


def _records(spark: SparkSession, path: str, file_name: Column) -> DataFrame:
    """All records, headers too: file and text as it stands in the file.

    The parser hands out a record's text when it does not fit the declared columns, so the only one
    declared is a date in a format that no text has.
    """
    rows = (spark.read.schema("_date date, _record string")
            .options(header=False, multiLine=True, escape='"', nullValue=ABSENT, recursiveFileLookup=True, dateFormat="'\u0001'",
                     mode="PERMISSIVE", columnNameOfCorruptRecord="_record").csv(path))
    return rows.select(file_name.alias("file"), F.coalesce("_record", F.col("_date").cast("string")).alias("record"))


def _with_fields(records: DataFrame, text: str, width: int) -> DataFrame:
    """Add the fields of the record in column ``text``, NULL where empty, and their number; of quoted records, ``width`` fields at most."""
    names = [f"_c{i}" for i in range(width)]
    quoted = F.contains(text, F.lit('"'))
    parsed = F.from_csv(text, ", ".join(f"{n} string" for n in names), {"escape": '"', "nullValue": ABSENT, "multiLine": "true"})
    plain = F.transform(F.split(text, ",", -1), lambda field: F.when(field != "", field))
    unquoted = F.regexp_replace(text, '"[^"]*"', "")
    return (records.withColumn("_parsed", F.when(quoted, parsed))
            .withColumn("fields", F.when(quoted, F.array(*[F.col("_parsed")[n] for n in names])).otherwise(plain))
            .withColumn("size", F.when(quoted, F.size(F.split(unquoted, ",", -1))).otherwise(F.size("fields"))).drop("_parsed"))


def land_damaged_csv(spark: SparkSession, exports: str, tables: str, columns: T.StructType, file_column: str,
                     file_name: Column | None = None) -> DataFrame:
    """Write the CSV files below ``exports`` as ``<tables>/records/table=raw`` and ``.../table=quarantine``.

    ``columns`` are the columns to load, with their types; one that a file lacks is NULL there, and
    columns not named are left out. ``<tables>/headers`` keeps each file's header. A record is rejected
    as ``field_count`` if it has more or fewer fields than its header, otherwise as ``bad_value`` if a
    value does not fit its column's type. A rejected row holds only its file (in ``file_column``),
    ``reject_reason`` and ``raw_record``. An empty field is NULL, a pair of quotes is empty text, times
    are in the session's time zone. Line breaks inside quotes stay as they are. A header repeated inside
    a file is skipped. A quote that is never closed takes the rest of its file into one rejected record.
    Returns both tables together.
    """
    width = 2 * len(columns) + 1
    records = _records(spark, exports, F.col("_metadata.file_name") if file_name is None else file_name)
    place = F.array(*[F.array_position("names", c.name).cast("int") - 1 for c in columns])
    first = (records.withColumn("_place", F.monotonically_increasing_id()).groupBy("file")
             .agg(F.min_by("record", "_place").alias("header")))
    (_with_fields(first, "header", width)
     .select("file", F.slice("fields", 1, F.col("size")).alias("names"), "header", F.col("size").alias("header_size"))
     .withColumn("place", place).write.parquet(f"{tables}/headers"))

    headers = spark.read.parquet(f"{tables}/headers").drop("names")
    rows = _with_fields(records.join(headers, "file").where("record != header"), "record", width)
    text = {c.name: F.get("fields", F.get("place", F.lit(i))) for i, c in enumerate(columns)}
    typed = {c.name: F.col(f"_typed_{i}") for i, c in enumerate(columns)}
    # Each value is converted once, in a step of its own.
    rows = rows.select("*", *[text[c.name].try_cast(c.dataType).alias(f"_typed_{i}") for i, c in enumerate(columns)])
    unfit = F.lit(False)
    for c in columns:
        if not isinstance(c.dataType, T.StringType):
            unfit = unfit | (text[c.name].isNotNull() & typed[c.name].isNull())
    rows = rows.withColumn("reject_reason", F.when(F.col("size") != F.col("header_size"), "field_count").when(unfit, "bad_value"))
    good = F.col("reject_reason").isNull()
    loaded = [F.when(good, typed[c.name]).otherwise(F.col("file") if c.name == file_column else F.lit(None)).alias(c.name) for c in columns]
    # One pass over the files fills both tables.
    (rows.select(*loaded, "reject_reason", F.when(~good, F.col("record")).alias("raw_record"), F.when(good, "raw").otherwise("quarantine").alias("table"))
     .write.partitionBy("table").parquet(f"{tables}/records"))
    schema = T.StructType([*columns, *(T.StructField(n, T.StringType()) for n in ("reject_reason", "raw_record", "table"))])
    return spark.read.schema(schema).parquet(f"{tables}/records").drop("table")
