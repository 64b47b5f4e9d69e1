"""Uploaded event files: layout detection, validation, record extraction.

Each uploaded file is one row holding its whole text.  Everything below runs
inside that row with built-in JSON (VARIANT) and array functions, so files
are parsed in parallel without Python and without a shuffle:

* a text whose first non-space character is '[' is one JSON array of
  objects; any other text is newline-delimited objects (blank lines skipped);
* a file with any text that is not valid JSON for its layout is rejected
  whole ('malformed_json');
* an object whose ``event_timestamp`` is missing or not an accepted form is
  rejected alone ('bad_timestamp').
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.json_text import BLANKS, allow_repeated_keys, array_elements, is_object, single_value
from tallyspark.functions import periods
from tallyspark.session import checkpointed
from tallyspark.sources import stores

TEXT_FIELDS = ["company_id", "service_name", "event_name", "flow_id", "form_name", "session_id"]
INGESTED_COLUMNS = ["company_id", "event_timestamp", "service_name", "event_name", "flow_id", "form_name",
                    "session_id", "event_month", "source_file"]
QUARANTINE_COLUMNS = ["file_name", "record_no", "reason"]

# Accepted timestamp texts: ISO with 'T', optional fraction and a 'Z' or
# numeric offset; or 'YYYY-MM-DD HH:MM:SS' taken as UTC.
ISO_ZONED = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):([0-5]\d)(\.\d+)?(Z|[+-]\d{2}:?\d{2})\z"
SPACED_UTC = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)\z"


def parse_timestamp_text(text: F.Column) -> F.Column:
    """UTC zone-less timestamp of an accepted timestamp text, else NULL.

    Built from its parts, so the result never depends on the session time
    zone; an offset is subtracted to reach UTC.
    """
    iso = text.rlike(ISO_ZONED)
    spaced = text.rlike(SPACED_UTC)

    def part(i):
        return F.when(iso, F.regexp_extract(text, ISO_ZONED, i)).otherwise(F.regexp_extract(text, SPACED_UTC, i))

    fraction = F.when(iso, F.substring(F.regexp_extract(text, ISO_ZONED, 7), 1, 7)).otherwise(F.lit(""))
    seconds = F.concat(part(6), fraction).cast("decimal(8,6)")
    local = F.try_make_timestamp_ntz(part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
                                     part(4).cast("int"), part(5).cast("int"), seconds)
    zone = F.regexp_extract(text, ISO_ZONED, 8)
    digits = F.regexp_replace(zone, ":", "")
    offset_minutes = F.when((zone == "Z") | (zone == ""), F.lit(0)).otherwise(
        (F.substring(digits, 2, 2).cast("int") * 60 + F.substring(digits, 4, 2).cast("int"))
        * F.when(F.substring(digits, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1)))
    utc = local - F.make_dt_interval(F.lit(0), F.lit(0), offset_minutes, F.lit(0))
    return F.when(iso | spaced, utc)


def parse_files(files: DataFrame) -> DataFrame:
    """One row per file: file_name, ok (valid for its layout) and ``records``.

    ``records`` is the array of parsed objects in file order (array order or
    order of non-blank lines).
    """
    allow_repeated_keys(files.sparkSession)
    content = F.col("content")
    is_array = F.ltrim(content, F.lit(BLANKS)).startswith("[")
    array_objects = array_elements(content)
    array_ok = array_objects.isNotNull() & F.forall(array_objects, is_object)
    lines = F.filter(F.split(content, "\n"), lambda line: ~line.rlike(r"^\s*$"))
    line_objects = F.transform(lines, single_value)
    lines_ok = F.forall(line_objects, lambda v: v.isNotNull() & is_object(v))
    return files.select(
        "file_name", "received_at",
        F.when(is_array, array_ok).otherwise(lines_ok).alias("ok"),
        F.when(is_array, array_objects).otherwise(line_objects).alias("records"))


def file_items(parsed: DataFrame) -> DataFrame:
    """Every object of accepted files with its 1-based position and parsed fields; one row without position for other files."""
    rows = parsed.select("file_name", "ok", F.posexplode_outer(F.when(F.col("ok"), F.col("records"))).alias("pos", "obj"))
    fields = [F.try_variant_get(F.col("obj"), f"$.{name}", "string").alias(name) for name in TEXT_FIELDS]
    ts_text = F.try_variant_get(F.col("obj"), "$.event_timestamp", "string")
    return rows.select("file_name", "ok", (F.col("pos") + 1).cast("long").alias("record_no"),
                       parse_timestamp_text(ts_text).alias("event_timestamp"), *fields)


def accepted(items: DataFrame) -> DataFrame:
    """Events of accepted files whose timestamp is usable, with month and source file."""
    return items.where(F.col("event_timestamp").isNotNull()).select(
        "company_id", "event_timestamp", "service_name", "event_name", "flow_id", "form_name",
        "session_id", periods.month_start().alias("event_month"), F.col("file_name").alias("source_file"))


def rejected(items: DataFrame) -> DataFrame:
    """Rejected files ('malformed_json', record_no NULL) and objects ('bad_timestamp')."""
    sound = F.coalesce("ok", F.lit(False))
    reason = F.when(~F.col("ok"), "malformed_json").when(
        sound & F.col("record_no").isNotNull() & F.col("event_timestamp").isNull(), "bad_timestamp")
    return items.select("file_name", "record_no", reason.alias("reason")).where("reason IS NOT NULL")


def ingest_event_files(files: DataFrame) -> DataFrame:
    """Accepted events of every uploaded file (see module docstring for the rules)."""
    return accepted(file_items(parse_files(files)))


def quarantine_event_files(files: DataFrame) -> DataFrame:
    """Every file or object the ingest rejects, with the reason."""
    return rejected(file_items(parse_files(files)))


LOAD_MARKS = "source_file string, loaded boolean"


def _load_marks(spark: SparkSession, path: str, events_path: str) -> DataFrame:
    """Which files were loaded; started from the stored events if there is no such table yet."""
    marks = stores.read_store(spark, path, LOAD_MARKS)
    if marks is None:
        stored = stores.read_store(spark, events_path, "source_file string")
        known = spark.createDataFrame([], "source_file string") if stored is None else stored.distinct()
        stores.append(known.withColumn("loaded", F.lit(True)), path)
        marks = spark.read.schema(LOAD_MARKS).parquet(path)
    return marks.withColumnRenamed("source_file", "file_name")


def load_event_files(files: DataFrame, events_path: str, quarantine_path: str) -> None:
    """Append accepted events (partitioned by event_month) and rejects to their tables.

    Files loaded before are passed over, so reruns and replays append nothing.
    Which ones those are stands in a small table beside the events (``events_path``
    with ``_files`` added): a file is marked before its events are written, and as
    loaded after it.  The stored events are searched only for files that a
    stopped load left with the first mark alone.
    """
    spark = files.sparkSession
    marks_path = f"{events_path.rstrip('/')}_files"
    marks = _load_marks(spark, marks_path, events_path)
    items = checkpointed(file_items(parse_files(files.join(marks.where("loaded"), "file_name", "left_anti"))))
    if items.isEmpty() and stores.read_store(spark, events_path, "source_file string") is not None:
        return
    names = items.select("file_name").distinct()
    events = accepted(items)
    if not names.join(marks, "file_name", "left_semi").isEmpty():
        events = stores.not_stored(events, events_path, ["source_file"])
    marked = names.withColumnRenamed("file_name", "source_file")
    stores.append(marked.withColumn("loaded", F.lit(False)), marks_path)
    stores.append_new(rejected(items), quarantine_path, QUARANTINE_COLUMNS)
    stores.append(events, events_path, "event_month")
    stores.append(marked.withColumn("loaded", F.lit(True)), marks_path)


def read_event_files(spark, path: str) -> DataFrame:
    """Uploaded files at ``path`` (a folder, file or glob) as rows of the upload table.

    Each file is read whole, so its layout is detected from its own text.
    ``received_at`` is the file's modification time as UTC wall-clock time,
    independent of the session time zone.
    """
    session_zone = spark.conf.get("spark.sql.session.timeZone")
    raw = spark.read.text(path, wholetext=True)
    modified = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    return raw.select(F.col("_metadata.file_path").alias("file_name"),
                      F.convert_timezone(F.lit(session_zone), F.lit("UTC"), modified).alias("received_at"),
                      F.col("value").alias("content"))


def read_events_json(spark, path: str) -> DataFrame:
    """Accepted events of the JSON files at ``path`` (arrays or newline-delimited objects)."""
    return ingest_event_files(read_event_files(spark, path))
