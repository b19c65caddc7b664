"""Loading headed CSV exports into the raw tables with declared types.

Columns are matched by header name, so files may list them in any order;
columns the schema does not know pass through as text. Quoted fields keep
commas, doubled quotes, line breaks and surrounding white space. An empty
field reads as NULL. A line with any field that fails its declared type, or
with the wrong number of fields, is rejected whole into a quarantine table
together with its file name; the other lines are stored.

Files are read as lines, in as many tasks as their size asks for. A line whose
quotes don't match may open a quoted field that goes on below. It is joined with the
next such line, and all between, where that gives one well-quoted record; otherwise
it is rejected alone, and the lines after it are read as usual. So a stray quote
costs its own line only. Rows may be separated by LF or CR LF.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketflow.schema import RAW_SCHEMAS
from basketflow.sources.catalog import DEFAULT_NAMESPACE, overwrite_table

CORRUPT = "_corrupt_record"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Lines that one record may span.
MOST_LINES = 10_000

CSV_OPTIONS: dict[str, str] = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line with its file, the part of the file that a task reads, and a number that grows by one within it."""
    return spark.read.text(path, lineSep="\n").select(
        "value", F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"), (F.size(F.split("value", '"')) % 2 == 0).alias("open"))


def csv_header(spark: SparkSession, path: str) -> tuple[str, list[str]]:
    """The first line of the export, and the column names in it."""
    first = spark.read.text(path, lineSep="\n").first()
    if first is None:
        return "", []
    names = spark.createDataFrame([(first[0].removesuffix("\r"),)], "line string").select(
        F.from_csv("line", F.schema_of_csv(F.lit(first[0].removesuffix("\r")), CSV_OPTIONS), CSV_OPTIONS)).first()[0]
    return first[0], [str(v) for v in names]


def header_schema(header: list[str], declared: T.StructType) -> T.StructType:
    """The file's columns in file order, typed by name; unknown columns as text."""
    known = {f.name: f.dataType for f in declared.fields}
    fields = [T.StructField(name, known.get(name, T.StringType()), True) for name in header]
    return T.StructType(fields + [T.StructField(CORRUPT, T.StringType(), True)])


def _without_cr(record: str) -> Column:
    """A record without what CR LF leaves at its end."""
    return F.regexp_replace(record, r"\r\z", "")


def well_quoted(text: Column) -> Column:
    """Whether ``text`` is one record whose quotes enclose whole fields."""
    # Every second part lies outside of quotes; an empty one there is a doubled quote, or an end of the record.
    parts = F.split(text, '"')
    last = F.size(parts) - 1
    between = lambda part, i: (part == "") | (
        ~part.contains("\n") & ((i == 0) | part.startswith(",")) & ((i == last) | part.endswith(",")))
    wrong = F.filter(parts, lambda part, i: (i % 2 == 0) & ~between(part, i))
    return (last % 2 == 0) & (F.size(wrong) == 0)


def _joined_lines(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Records of files in which quotes stay open at ends of lines: ``record``, ``source_file`` and ``open``.

    Only the numbers of such lines are put in order per file. Texts meet by line
    number, so that no task gets more of a file than others.
    """
    before = Window.partitionBy("source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    first = blocks.select("source_file", "block", (F.coalesce(F.sum("lines").over(before), F.lit(0)) - F.col("first_id")).alias("shift"))
    numbered = lines.join(F.broadcast(first), ["source_file", "block"]).select(
        "source_file", (F.col("id") + F.col("shift")).alias("line"), "value", "open")
    in_order = Window.partitionBy("source_file").orderBy("line")
    pairs = numbered.where("open").select("source_file", "line", F.lead("line").over(in_order).alias("until"))
    near = pairs.where(F.col("until") - F.col("line") < MOST_LINES)
    span = F.explode(F.sequence("start", "until")).alias("line")
    texts = (near.withColumnRenamed("line", "start").select("source_file", "start", "until", span)
             .join(numbered, ["source_file", "line"]).groupBy("source_file", "start", "until")
             .agg(F.array_sort(F.collect_list(F.struct("line", "value"))).alias("parts"))
             .select("source_file", "start", "until", F.array_join("parts.value", "\n").alias("record")))
    good = texts.where(well_quoted(_without_cr("record")))
    # Of records that would share a line, every second one counts, from the first on.
    starts = Window.partitionBy("source_file").orderBy("start")
    apart = F.coalesce(F.col("start") != F.lag("until").over(starts), F.lit(True)).cast("int")
    chained = good.select("source_file", "start", "until", apart.alias("apart")).withColumn("chain", F.sum("apart").over(starts))
    place = F.row_number().over(Window.partitionBy("source_file", "chain").orderBy("start"))
    taken = chained.withColumn("place", place).where("place % 2 = 1").select("source_file", "start", "until")
    alone = numbered.join(taken.select("source_file", span), ["source_file", "line"], "left_anti")
    return (good.join(taken, ["source_file", "start", "until"], "left_semi").select("record", "source_file", F.lit(False).alias("open"))
            .unionByName(alone.select(F.col("value").alias("record"), "source_file", "open")))


def read_csv_typed(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """Parse an export; rejected lines carry their raw text in ``_corrupt_record``."""
    line, header = csv_header(spark, path)
    lines = _lines(spark, path)
    blocks = lines.groupBy("source_file", "block").agg(
        F.count("*").alias("lines"), F.min("id").alias("first_id"), F.bool_or("open").alias("open"))
    if blocks.where("open").isEmpty():
        records = lines.select(F.col("value").alias("record"), "source_file", "open")
    else:
        records = _joined_lines(lines, blocks)
    records = records.where((F.col("record") != line) & (F.trim(F.translate("record", "\r", "")) != ""))
    text = _without_cr("record")
    schema = header_schema(header, declared)
    options = {**CSV_OPTIONS, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
    parsed = records.select(F.from_csv(text, schema.toDDL(), options).alias("row"), text.alias("text"), "source_file",
                            "open")
    corrupt = F.when(F.col("open"), F.col("text")).otherwise(F.col(f"row.{CORRUPT}"))
    return parsed.select(*[F.col("row")[name].alias(name) for name in header], corrupt.alias(CORRUPT), "source_file")


def split_rejected(parsed: DataFrame, declared: T.StructType, table: str) -> tuple[DataFrame, DataFrame]:
    """Good rows in declared column order (extras after), and rejected lines."""
    names = [f.name for f in declared.fields]
    extras = [c for c in parsed.columns if c not in names and c not in (CORRUPT, "source_file")]
    good = parsed.where(F.col(CORRUPT).isNull())
    for f in declared.fields:
        if f.name not in good.columns:
            good = good.withColumn(f.name, F.lit(None).cast(f.dataType))
    good = good.select(*names, *extras)
    bad = parsed.where(F.col(CORRUPT).isNotNull()).select(
        F.lit(table).alias("table_name"), "source_file", F.col(CORRUPT).alias("raw_line"))
    return good, bad


def ingest_csv_table(spark: SparkSession, table: str, path: str,
                     namespace: str = DEFAULT_NAMESPACE,
                     declared: T.StructType | None = None) -> tuple[DataFrame, DataFrame]:
    """Load one export, replace the stored raw table and its quarantine.

    Returns the stored table and the stored quarantine, read back.
    """
    schema = declared or RAW_SCHEMAS[table]
    # Spark tells rejected lines only where it parses all columns, so both
    # writes read one parsed copy.
    parsed = read_csv_typed(spark, path, schema).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good, bad = split_rejected(parsed, schema, table)
        stored = overwrite_table(good, table, namespace)
        rejected = overwrite_table(bad, f"{table}_rejected", namespace)
    finally:
        parsed.unpersist()
    return stored, rejected


def ingest_csv(spark: SparkSession, files: dict[str, str],
               namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Load every export in ``files`` ({table: path}) and report rows per table."""
    rows = []
    for table, path in files.items():
        stored, rejected = ingest_csv_table(spark, table, path, namespace)
        rows.append((table.lower(), stored.count(), rejected.count()))
    return spark.createDataFrame(rows, "table_name string, rows_loaded bigint, rows_rejected bigint")
