"""Feed deliveries, staging CSV and key lists."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from caseledger.functions.text import strip_ws
from caseledger.schemas import CASE_FEED, CASE_RECORD


def read_feed_json(spark: SparkSession, paths: str | list[str],
                   schema: T.StructType = CASE_RECORD) -> DataFrame:
    """JSON-lines feed files (many files are one DataFrame), explicit schema,
    with the file each record came from."""
    return (spark.read.schema(schema).option("mode", "PERMISSIVE").json(paths)
            .withColumn("source_file", F.input_file_name()))


def read_feed_json_array(spark: SparkSession, paths: str | list[str],
                         schema: T.StructType = CASE_RECORD) -> DataFrame:
    """Feed files that each hold one JSON array of records (a slurped
    delivery): every array element becomes a row."""
    return (spark.read.schema(schema).option("multiLine", True).option("mode", "PERMISSIVE").json(paths)
            .withColumn("source_file", F.input_file_name()))


def read_feed_folder(spark: SparkSession, path: str) -> DataFrame:
    """All records of a folder of feed files, each file holding JSON lines or one JSON
    array (``form`` 'lines' or 'array'). ``source_file`` is the name that a file was
    delivered under: that of its folder ``source_file=<name>`` if it lies in one, else
    its own. What is no record has no case number."""
    start = F.ltrim("value").startswith("[")
    files = spark.read.option("recursiveFileLookup", True).text(path).select(F.col("_metadata.file_path").alias("path"), start.alias("start"))
    arrays = [r[0] for r in files.groupBy("path").agg(F.bool_or("start").alias("is_array")).filter("is_array").select("path").collect()]

    def read(form: str, is_array: bool) -> DataFrame:
        rows = spark.read.schema(CASE_FEED).option("multiLine", is_array).option("mode", "PERMISSIVE").json(path)
        mine = F.col("_metadata.file_path").isin(arrays)
        rows = rows.filter(mine if is_array else ~mine)
        own_name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
        name = F.coalesce("source_file", own_name)
        return rows.select(*(name.alias(c) if c == "source_file" else F.col(c) for c in CASE_FEED.fieldNames()), F.lit(form).alias("form"))

    return read("lines", False).union(read("array", True))


def records_of_lines(lines: DataFrame) -> DataFrame:
    """``lines`` with the case ``record`` that each ``line`` holds: null unless the
    line is one complete JSON object. Keys may come in any order, unknown ones are
    ignored and missing ones are null."""
    # Spark reads an object and ignores what follows it. As the only item of a list
    # and as the value of a key, a line can't have anything before or after it.
    strict = {"allowSingleQuotes": "false"}
    line = F.col("line")
    listed = F.from_json(F.concat(F.lit("["), line, F.lit("]")), T.ArrayType(CASE_RECORD), strict)
    held = F.from_json(F.concat(F.lit('{"record":'), line, F.lit("}")), "record struct<case_number:string>", strict)
    complete = (F.size(listed) == 1) & held["record"].isNotNull()
    return lines.withColumn("record", F.when(complete, F.get(listed, F.lit(0))))


def union_feeds(feeds: list[DataFrame]) -> DataFrame:
    """Concatenate deliveries by column name, never by position; every row kept."""
    if not feeds:
        raise ValueError("no feed to union")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), feeds)


def read_staging_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Headerless staging CSV; short rows are filled with null."""
    return (spark.read.schema(schema).option("header", False)
            .option("mode", "PERMISSIVE").option("multiLine", True).option("lineSep", "\n")
            .option("escape", '"').csv(path))


def keys_from_text(spark: SparkSession, text: str) -> DataFrame:
    """Key list given as one text: comma- or line-separated, entries stripped,
    blanks dropped, each key once."""
    one = spark.range(1).select(F.lit(text).alias("t"))
    return keys_from_lines(one.select(F.explode(F.split("t", r"[,\r\n]")).alias("value")))


def keys_from_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Key list from a one-column DataFrame of lines (e.g. ``spark.read.text``);
    commas inside a line separate further keys."""
    keys = (lines.select(F.explode(F.split(F.col(column), ",")).alias("k"))
            .select(strip_ws(F.col("k")).alias("case_number")))
    return keys.filter(F.col("case_number") != "").distinct()


def read_key_list(spark: SparkSession, path: str) -> DataFrame:
    """Key-list files, one key per line."""
    return keys_from_lines(spark.read.text(path))
