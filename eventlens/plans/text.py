"""Jobs over text: verse lines, raw ``key,millis`` socket lines and water-gate CSV lines.

Tokens are the runs of ASCII letters, digits and underscore; everything else
(accented and CJK letters included) separates tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import tables
from eventlens.functions.columns import ms_to_ts, tokens
from eventlens.operators.joins import append_side_value
from eventlens.operators.windows import sliding_slots
from eventlens.session import run_folder
from eventlens.sources import files
from eventlens.streaming import ticks
from eventlens.streaming.runner import drain
from eventlens.tables import FILES_PER_TRIGGER

_TOKENS_SQL = """
WITH t AS (
  SELECT line_id, arrival_ts, unnest(list_filter(regexp_split_to_array(lower(line), '[^A-Za-z0-9_]+'), lambda x: length(x) > 0)) AS word
  FROM text_lines)
"""


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.load(spark, base_dir, "text_lines")


WORD_COUNT_SQL = _TOKENS_SQL + "SELECT word, count(*) AS cnt FROM t GROUP BY word"


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each lower-cased word over all lines."""
    words = _lines(spark, base_dir).select(F.explode(tokens("line")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


SQL_WORD_COUNT_SQL = """
SELECT word, count(*) AS frequency
FROM (SELECT unnest(list_filter(regexp_split_to_array(line, '[^A-Za-z0-9_]+'), lambda x: length(x) > 0)) AS word FROM text_lines)
GROUP BY word
"""

# The query the job runs over its registered view of case-kept tokens.
TOKEN_FREQUENCY_QUERY = "SELECT word, count(*) AS frequency FROM {view} GROUP BY word"


def sql_word_count(spark: SparkSession, base_dir: str, view: str = "line_tokens") -> DataFrame:
    """Word frequencies by a SQL query over a registered view of tokens, keeping case."""
    words = _lines(spark, base_dir).select(F.explode(tokens("line", lower=False)).alias("word"))
    words.createOrReplaceTempView(view)
    return spark.sql(TOKEN_FREQUENCY_QUERY.format(view=view))


TOKENIZE_LINES_SQL = """
SELECT line_id, CAST(pos AS INTEGER) AS pos, token FROM (
  SELECT line_id, generate_subscripts(toks, 1) AS pos, unnest(toks) AS token
  FROM (SELECT line_id, list_filter(regexp_split_to_array(lower(line), '[^A-Za-z0-9_]+'), lambda x: length(x) > 0) AS toks FROM text_lines))
"""


def tokenize_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per lower-case token with its 1-based position in the line."""
    t = _lines(spark, base_dir).select("line_id", F.posexplode(tokens("line")).alias("p", "token"))
    return t.select("line_id", (F.col("p") + 1).cast("int").alias("pos"), "token")


SLIDING_WORD_COUNT_SQL = _TOKENS_SQL + """
, s AS (SELECT CAST(floor(epoch_ms(arrival_ts) / 1000) AS BIGINT) * 1000 AS slot, word FROM t)
SELECT epoch_ms(slot - k * 1000) AS window_start, epoch_ms(slot - k * 1000 + 5000) AS window_end, word, count(*) AS cnt
FROM s, range(0, 5) r(k) GROUP BY 1, 2, 3
"""


def word_slots(lines: DataFrame, ts: str = "arrival_ts", slide_ms: int = 1000) -> DataFrame:
    """Token counts per ``slide_ms`` slot of arrival time."""
    words = lines.select(F.unix_millis(ts).alias("_t"), F.explode(tokens("line")).alias("word"))
    return words.groupBy(
        (F.floor(F.col("_t") / slide_ms) * slide_ms).cast("long").alias("_slot"), "word"
    ).agg(F.count(F.lit(1)).alias("_c"))


def sliding_word_count(spark: SparkSession, base_dir: str, size_ms: int = 5000, slide_ms: int = 1000) -> DataFrame:
    """Word counts over 5 s windows sliding every second, by line arrival time."""
    fanned = sliding_slots(word_slots(_lines(spark, base_dir), slide_ms=slide_ms), "_slot", size_ms, slide_ms)
    agg = fanned.groupBy("window_start_ms", "window_end_ms", "word").agg(F.sum("_c").alias("cnt"))
    return agg.select(
        ms_to_ts("window_start_ms").alias("window_start"), ms_to_ts("window_end_ms").alias("window_end"), "word",
        F.col("cnt").cast("long").alias("cnt"),
    )


FN_STRING_SQL = """
SELECT line_id, lower(line) AS lower_line, CAST(length(line) AS INTEGER) AS n_chars,
       array_to_string(list_filter(regexp_split_to_array(lower(line), '[^A-Za-z0-9_]+'), lambda x: length(x) > 0), '-') AS tokens_joined,
       CAST(line_id AS VARCHAR) || ': ' || line AS labeled
FROM text_lines
"""


def fn_string(spark: SparkSession, base_dir: str) -> DataFrame:
    """String functions: lower-case, length in code points, joined tokens, labelled line."""
    t = _lines(spark, base_dir)
    return t.select(
        "line_id",
        F.lower("line").alias("lower_line"),
        F.char_length("line").cast("int").alias("n_chars"),
        F.array_join(tokens("line"), "-").alias("tokens_joined"),
        F.concat(F.col("line_id").cast("string"), F.lit(": "), F.col("line")).alias("labeled"),
    )


SHARED_FILE_ENRICH_SQL = """
SELECT arrival_seq, line || (SELECT arg_min(line, line_id) FROM text_lines) AS enriched FROM tick_lines
"""


def shared_file_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the first line of a shared side file (the verse lines, by line id) to every tick line."""
    tick_lines = tables.load(spark, base_dir, "tick_lines")
    first_line = _lines(spark, base_dir).agg(F.min_by("line", "line_id").alias("first_line"))
    return append_side_value(tick_lines, F.col("line"), first_line, "first_line", "enriched").select("arrival_seq", "enriched")


KEYED_TICK_WINDOWS_SQL = """
WITH p AS (
  SELECT arrival_seq, trim(split_part(line, ',', 1)) AS key, trim(split_part(line, ',', 2)) AS t_text,
         len(string_split(line, ',')) AS nf FROM tick_lines),
v AS (SELECT arrival_seq, key, t_text, CAST(t_text AS BIGINT) AS t FROM p
      WHERE nf >= 2 AND length(key) > 0 AND regexp_full_match(t_text, '-?[0-9]+')),
w AS (SELECT *, max(t) OVER (ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 AS wm,
             CAST(floor(t / 5000) AS BIGINT) * 5000 AS ws FROM v)
SELECT key, epoch_ms(ws) AS window_start, string_agg(t_text, '-' ORDER BY arrival_seq) AS vals
FROM w WHERE wm IS NULL OR wm < ws + 5000 - 1
GROUP BY key, ws
"""


def _drained_ticks(spark: SparkSession, base_dir: str, folder: str, delay_ms: int = 3000, size_ms: int = 5000) -> None:
    lines = tables.load_stream(spark, base_dir, "tick_lines", files_per_trigger=FILES_PER_TRIGGER)
    drain(ticks.tick_writer(lines, folder, f"{folder}/checkpoint", delay_ms, size_ms))


def keyed_tick_windows(spark: SparkSession, base_dir: str, delay_ms: int = 3000, size_ms: int = 5000, folder: str | None = None) -> DataFrame:
    """Each key's times per 5 s window, from streamed ``key,millis`` lines; lines late for a 3 s watermark are left out.

    Lines that no window takes are written to the log.
    """
    folder = folder or run_folder(spark, "keyed_tick_windows")
    _drained_ticks(spark, base_dir, folder, delay_ms, size_ms)
    return ticks.read_windows(spark, folder)


TICK_LINE_REJECTS_SQL = """
WITH f AS (
  SELECT *, string_split(line, ',') AS p FROM tick_lines),
p AS (SELECT arrival_seq, line, CASE WHEN len(p) < 2 THEN 'fields' WHEN trim(p[1]) = '' THEN 'key'
      WHEN NOT regexp_full_match(trim(p[2]), '-?[0-9]+') OR TRY_CAST(trim(p[2]) AS BIGINT) IS NULL THEN 'time' END AS reason,
      CASE WHEN len(p) >= 2 AND trim(p[1]) <> '' AND regexp_full_match(trim(p[2]), '-?[0-9]+') THEN TRY_CAST(trim(p[2]) AS BIGINT) END AS t FROM f),
w AS (SELECT *, max(t) OVER (ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 AS wm FROM p)
SELECT arrival_seq, line, coalesce(reason, 'late') AS reason FROM w
WHERE reason IS NOT NULL OR wm >= CAST(floor(t / 5000) AS BIGINT) * 5000 + 4999
"""


def tick_line_rejects(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Every line of the tick stream that its windows leave out, malformed or late, with the reason."""
    folder = folder or run_folder(spark, "tick_line_rejects")
    _drained_ticks(spark, base_dir, folder)
    return ticks.read_rejected(spark, folder)


def gate_csv_read(spark: SparkSession, base_dir: str) -> DataFrame:
    """Water-gate CSV lines as 17 named text fields; lines with another field count go to a quarantine folder."""
    parsed = files.parse_csv_lines(tables.load(spark, base_dir, "gate_csv"), "line", files.GATE_FIELDS)
    folder = run_folder(spark, "gate_csv_read")
    parsed.where(~F.col("_well_formed")).select("line").write.mode("errorifexists").parquet(f"{folder}/quarantine")
    return parsed.where("_well_formed").select(*files.GATE_FIELDS)
