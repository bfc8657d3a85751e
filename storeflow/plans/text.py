"""Text-statistics, record-sorting and plate-check queries and the jobs that write their tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.operators import plates, records, text, trips
from storeflow.plans.workspace import fresh_dir
from storeflow.sources.tables import read_table
from storeflow.sources.text import read_ordered_lines, write_ordered_lines


def text_line_count(spark: SparkSession, root: str) -> DataFrame:
    """Line feeds per uploaded text file."""
    return text.text_line_count(read_table(spark, root, "text_files"))


def text_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Words per uploaded text file."""
    return text.text_word_count(read_table(spark, root, "text_files"))


def text_letter_count(spark: SparkSession, root: str) -> DataFrame:
    """ASCII letters per uploaded text file."""
    return text.text_letter_count(read_table(spark, root, "text_files"))


def write_text_reports(stats: DataFrame, out_dir: str) -> None:
    """One four-line report file per input file, in a folder per ``file_id``."""
    lines = stats.select(
        "file_id", F.posexplode(F.slice(F.split("report", "\n", -1), 1, 4)).alias("line_no", "line")
    )
    write_ordered_lines(lines, "file_id", "line_no", "line", out_dir)


def text_stats_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Letters, words and lines per uploaded file; writes one report text file per input file."""
    stats = text.text_stats(read_table(spark, root, "text_files")).checkpoint(eager=True)
    write_text_reports(stats, out_dir or fresh_dir(spark, "text_reports"))
    return stats


def framed_text_scan(spark: SparkSession, root: str) -> DataFrame:
    """Record lines of every record file with the file's sort mode."""
    return records.framed_lines(read_table(spark, root, "record_files"))


def parse_records(spark: SparkSession, root: str) -> DataFrame:
    """Parsed names and date parts of every record line."""
    return records.parse_records(read_table(spark, root, "record_files")).drop("sort_mode")


def format_records(spark: SparkSession, root: str) -> DataFrame:
    """Every record rendered as ``first last d.m.y``."""
    return records.format_records(read_table(spark, root, "record_files"))


def sort_records_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Every file's records sorted by birth date, then name."""
    return records.sort_records_by_date(read_table(spark, root, "record_files"))


def sort_records_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Every file's records sorted by name, then birth date."""
    return records.sort_records_by_name(read_table(spark, root, "record_files"))


def write_record_sort(files: DataFrame, out_dir: str) -> DataFrame:
    """Sorts each file by its mode; writes one output text per accepted file and an error table.

    The sorted lines are written once as a table (``lines``), which cuts the
    lineage; the text outputs (``sorted``, one sub-folder per source path)
    and the returned rows are read from it. Rejected files go to
    ``rejected``.
    """
    sorted_lines, rejected = records.sort_by_mode(files)
    paths = files.select("file_id", "path")
    sorted_lines.join(paths, "file_id").write.mode("overwrite").parquet(f"{out_dir}/lines")
    lines = files.sparkSession.read.parquet(f"{out_dir}/lines")
    write_ordered_lines(lines, "path", "position", "line", f"{out_dir}/sorted")
    rejected.join(paths, "file_id").write.mode("overwrite").parquet(f"{out_dir}/rejected")
    return lines


def record_sort_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Sorted record lines of every file with a known mode; also writes outputs and rejections."""
    files = read_table(spark, root, "record_files")
    lines = write_record_sort(files, out_dir or fresh_dir(spark, "record_sort"))
    return lines.select("file_id", "position", "line")


def text_sink(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Writes each accepted record file's sorted lines as a text file and reads them back in order."""
    files = read_table(spark, root, "record_files")
    target = out_dir or fresh_dir(spark, "record_texts")
    write_record_sort(files, target)
    return read_ordered_lines(spark, f"{target}/sorted", "path")


def validate_plates(spark: SparkSession, root: str) -> DataFrame:
    """Validity of every distinct plate text."""
    return plates.validate_plates(read_table(spark, root, "plate_reads"))


def extract_plate_parts(spark: SparkSession, root: str) -> DataFrame:
    """Number and region of every distinct valid plate text."""
    return plates.extract_plate_parts(read_table(spark, root, "plate_reads"))


def plate_check_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Checks every read once; writes valid reads and a quarantine of rejected reads.

    One write lays the checked reads out by validity: ``valid=true`` is the
    table of valid reads with number and region, ``valid=false`` the
    quarantine of rejected reads.
    """
    target = out_dir or fresh_dir(spark, "plate_check")
    checked = plates.check_reads(read_table(spark, root, "plate_reads"))
    checked.write.mode("overwrite").partitionBy("valid").parquet(target)
    stored = spark.read.schema(CHECKED_READS_SCHEMA).parquet(target)
    return stored.select("read_id", "camera_id", "read_at", "plate_upper", "valid", "plate_number", "region")


def plate_reads_by_camera(spark: SparkSession, root: str) -> DataFrame:
    """Reads, share of valid plates and distinct plates per camera and day."""
    return trips.reads_by_camera(read_table(spark, root, "plate_reads"))


def vehicle_trips_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Follows every vehicle from camera to camera and writes its trips."""
    target = out_dir or fresh_dir(spark, "vehicle_trips")
    trips.vehicle_trips(read_table(spark, root, "plate_reads")).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


CHECKED_READS_SCHEMA = (
    "read_id bigint, camera_id int, read_at timestamp, plate_upper string, plate_number string, region string, "
    "valid boolean"
)


# Reference SQL (DuckDB over the tables registered as views under their
# names) stating what each query returns, for tests. DuckDB's \S also
# matches a vertical tab, so the word class is spelled out.

TEXT_LINE_COUNT_SQL = """
SELECT file_id, CAST(length(body) - length(replace(body, chr(10), '')) AS BIGINT) AS lines FROM text_files
"""

TEXT_WORD_COUNT_SQL = """
SELECT file_id, CAST(len(regexp_extract_all(body, '[^ \\t\\n\\x0B\\f\\r]+')) AS BIGINT) AS words FROM text_files
"""

TEXT_LETTER_COUNT_SQL = """
SELECT file_id, CAST(len(regexp_extract_all(body, '[A-Za-z]')) AS BIGINT) AS letters FROM text_files
"""

_RECORD_LINES = """
WITH split AS (
  SELECT file_id,
         CASE WHEN body = '' OR suffix(body, chr(10)) THEN string_split(body, chr(10))[1:-2]
              ELSE string_split(body, chr(10)) END AS lines
  FROM record_files),
framed AS (
  SELECT file_id, lines[len(lines)] AS sort_mode, lines[2:len(lines) - 1] AS records
  FROM split WHERE len(lines) >= 3),
numbered AS (
  SELECT file_id, sort_mode, CAST(generate_subscripts(records, 1) AS INTEGER) AS line_no, unnest(records) AS line
  FROM framed),
fields AS (
  SELECT file_id, line_no, line, sort_mode, regexp_extract_all(line, '[^ \\t]+') AS f FROM numbered),
parsed AS (
  SELECT file_id, line_no, sort_mode,
         coalesce(f[1], '') AS first_name, coalesce(f[2], '') AS last_name,
         coalesce(try_cast(nullif(regexp_extract(coalesce(f[3], ''), '^[0-9]+'), '') AS INTEGER), 0) AS day,
         coalesce(try_cast(nullif(regexp_extract(coalesce(f[4], ''), '^[0-9]+'), '') AS INTEGER), 0) AS month,
         coalesce(try_cast(nullif(regexp_extract(coalesce(f[5], ''), '^[0-9]+'), '') AS INTEGER), 0) AS year
  FROM fields)
"""

FRAMED_TEXT_SCAN_SQL = _RECORD_LINES + "SELECT file_id, line_no, line, sort_mode FROM numbered"

PARSE_RECORDS_SQL = _RECORD_LINES + "SELECT file_id, line_no, first_name, last_name, day, month, year FROM parsed"

FORMAT_RECORDS_SQL = _RECORD_LINES + """
SELECT file_id, line_no, printf('%s %s %d.%d.%d', first_name, last_name, day, month, year) AS text FROM parsed
"""

SORT_RECORDS_BY_DATE_SQL = _RECORD_LINES + """
SELECT file_id,
       CAST(row_number() OVER (PARTITION BY file_id ORDER BY year, month, day, last_name, first_name, line_no) AS INTEGER)
         AS position,
       printf('%s %s %d.%d.%d', first_name, last_name, day, month, year) AS line
FROM parsed
"""

SORT_RECORDS_BY_NAME_SQL = _RECORD_LINES + """
SELECT file_id,
       CAST(row_number() OVER (PARTITION BY file_id ORDER BY last_name, first_name, year, month, day, line_no) AS INTEGER)
         AS position,
       printf('%s %s %d.%d.%d', first_name, last_name, day, month, year) AS line
FROM parsed
"""

RECORD_SORT_JOB_SQL = _RECORD_LINES + """
SELECT file_id,
       CAST(row_number() OVER (PARTITION BY file_id ORDER BY
         CASE WHEN sort_mode = 'date' THEN year END, CASE WHEN sort_mode = 'date' THEN month END,
         CASE WHEN sort_mode = 'date' THEN day END, last_name, first_name, year, month, day, line_no) AS INTEGER)
         AS position,
       printf('%s %s %d.%d.%d', first_name, last_name, day, month, year) AS line
FROM parsed WHERE sort_mode IN ('date', 'name')
"""

TEXT_SINK_SQL = _RECORD_LINES + """
SELECT r.path,
       CAST(row_number() OVER (PARTITION BY p.file_id ORDER BY
         CASE WHEN sort_mode = 'date' THEN year END, CASE WHEN sort_mode = 'date' THEN month END,
         CASE WHEN sort_mode = 'date' THEN day END, last_name, first_name, year, month, day, line_no) AS INTEGER)
         AS position,
       printf('%s %s %d.%d.%d', first_name, last_name, day, month, year) AS line
FROM parsed p JOIN record_files r ON r.file_id = p.file_id WHERE sort_mode IN ('date', 'name')
"""

_PLATE = "'^[АВЕКМНОРСТУХABEKMHOPCTYX]\\p{Nd}{3}[АВЕКМНОРСТУХABEKMHOPCTYX]{2}\\p{Nd}{1,3}'"

VALIDATE_PLATES_SQL = """
SELECT plate_text, count(*) AS reads, upper(plate_text) AS plate_upper,
       coalesce(regexp_matches(upper(plate_text), """ + _PLATE + """), false) AS valid,
       coalesce(regexp_full_match(upper(plate_text), """ + _PLATE[0] + _PLATE[2:] + """), false) AS strict_valid
FROM plate_reads GROUP BY plate_text
"""

EXTRACT_PLATE_PARTS_SQL = """
SELECT plate_text,
       CASE WHEN regexp_matches(upper(plate_text), """ + _PLATE + """) THEN substr(upper(plate_text), 1, 6) END
         AS plate_number,
       CASE WHEN regexp_matches(upper(plate_text), """ + _PLATE + """) THEN substr(upper(plate_text), 7) END AS region
FROM (SELECT DISTINCT plate_text FROM plate_reads)
"""

PLATE_CHECK_JOB_SQL = """
SELECT DISTINCT read_id, camera_id, read_at, upper(plate_text) AS plate_upper,
       coalesce(regexp_matches(upper(plate_text), """ + _PLATE + """), false) AS valid,
       CASE WHEN regexp_matches(upper(plate_text), """ + _PLATE + """) THEN substr(upper(plate_text), 1, 6) END
         AS plate_number,
       CASE WHEN regexp_matches(upper(plate_text), """ + _PLATE + """) THEN substr(upper(plate_text), 7) END AS region
FROM plate_reads
"""

PLATE_READS_BY_CAMERA_SQL = """
WITH once AS (SELECT DISTINCT read_id, camera_id, CAST(read_at AS DATE) AS day, upper(plate_text) AS plate FROM plate_reads),
judged AS (SELECT *, coalesce(regexp_matches(plate, """ + _PLATE + """), false) AS valid FROM once)
SELECT camera_id, day, count(*) AS reads, count(*) FILTER (valid) / count(*) AS valid_share,
       count(DISTINCT plate) FILTER (valid) AS distinct_plates
FROM judged GROUP BY 1, 2
"""

VEHICLE_TRIPS_SQL = f"""
WITH once AS (
  SELECT DISTINCT read_id, camera_id, read_at,
         translate(regexp_extract(upper(plate_text), {_PLATE}), '{plates.CYRILLIC_PLATE_LETTERS}{trips.decimal_digits()[0]}',
                   '{plates.LATIN_PLATE_LETTERS}{trips.decimal_digits()[1]}') AS vehicle
  FROM plate_reads),
marked AS (
  SELECT *, coalesce(read_at - lag(read_at) OVER w > INTERVAL 12 HOURS, true) AS opens
  FROM once WHERE vehicle != '' AND read_at IS NOT NULL WINDOW w AS (PARTITION BY vehicle ORDER BY read_at, read_id)),
numbered AS (SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY vehicle ORDER BY read_at, read_id) AS trip FROM marked)
SELECT vehicle, min(read_at) AS trip_start, max(read_at) AS trip_end, count(*) AS reads, list(camera_id ORDER BY read_at, read_id) AS cameras
FROM numbered GROUP BY vehicle, trip
"""

TEXT_SCAN_SQL = """
WITH split AS (
  SELECT path,
         CASE WHEN body = '' OR suffix(body, chr(10)) THEN string_split(body, chr(10))[1:-2]
              ELSE string_split(body, chr(10)) END AS lines
  FROM text_files)
SELECT path, CAST(generate_subscripts(lines, 1) AS BIGINT) AS line_no, unnest(lines) AS line FROM split
"""

# each of the two large files is the bodies of every other uploaded file, joined without a break
TEXT_SCAN_LARGE_SQL = """
WITH large AS (
  SELECT if(file_id % 2 = 0, 'large/even.txt', 'large/odd.txt') AS path, string_agg(body, '' ORDER BY file_id) AS body
  FROM text_files GROUP BY 1),
split AS (
  SELECT path,
         CASE WHEN body = '' OR suffix(body, chr(10)) THEN string_split(body, chr(10))[1:-2]
              ELSE string_split(body, chr(10)) END AS lines
  FROM large)
SELECT path, CAST(generate_subscripts(lines, 1) AS BIGINT) AS line_no, unnest(lines) AS line FROM split
"""
