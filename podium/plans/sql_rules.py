"""The pipeline rules written as plain SQL (DuckDB dialect).

These fragments state, independently of the DataFrame code, what each rule
keeps and computes. Query modules compose them into complete SQL texts that
tests run over the same tables and compare with the Spark jobs.
"""

from __future__ import annotations

# White space trimmed before a text is read as a decimal number.
WS = r"[ \t\n\x0B\f\r]"

# Signed decimal number with optional fraction and exponent.
DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Digits with an optional fraction, and at most one final line terminator.
DIGITS_RE = r"^[0-9]+(\.[0-9]+)?(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$"


def decimal_value(col: str) -> str:
    """SQL: number of a white-space-trimmed decimal text, else NULL."""
    t = f"regexp_replace({col}, '^{WS}+|{WS}+$', '', 'g')"
    return f"(CASE WHEN regexp_matches({t}, '{DECIMAL_RE}') THEN TRY_CAST({t} AS DOUBLE) END)"


def digits_value(col: str) -> str:
    """SQL: number of a space-trimmed plain digit text, else NULL."""
    t = f"trim({col}, ' ')"
    return (
        f"(CASE WHEN regexp_matches({t}, '{DIGITS_RE}') "
        f"THEN CAST(regexp_extract({t}, '^[0-9]+(\\.[0-9]+)?') AS DOUBLE) END)"
    )


def medal_rule(col: str, tokens: tuple[str, ...]) -> str:
    """SQL: the medal normalisation rule."""
    listed = ", ".join(f"'{t}'" for t in tokens)
    t = f"trim({col}, ' ')"
    return f"(CASE WHEN {col} IS NULL OR {t} = '' OR lower({t}) IN ({listed}) THEN 'No medal' ELSE {t} END)"


def half_up_mean(col: str, places: int = 2) -> str:
    """SQL: mean of `col` rounded half up, computed on integer micro-units."""
    scale = 10**places
    micro = f"round({col} * 1000000)::HUGEINT"
    return (
        f"(CAST((2 * sum({micro}) * {scale} + 1000000 * count({col})) "
        f"// (2000000 * count({col})) AS DOUBLE) / {scale})"
    )


BATCH_BIO = f"""
SELECT * FROM (
  SELECT athlete_id, sex, country_noc,
         {decimal_value('height')} AS height,
         {decimal_value('weight')} AS weight
  FROM athlete_bio)
WHERE height BETWEEN 100 AND 250 AND weight BETWEEN 30 AND 250
  AND NOT isnan(height) AND NOT isnan(weight)
"""

STREAM_BIO = f"""
SELECT * FROM (
  SELECT athlete_id, sex, country_noc,
         {digits_value('height')} AS height,
         {digits_value('weight')} AS weight
  FROM athlete_bio)
WHERE height IS NOT NULL AND weight IS NOT NULL
"""

BATCH_RESULTS = f"""
SELECT athlete_id, sport, {medal_rule('medal', ('na', 'nan', 'none', 'null'))} AS medal
FROM athlete_event_results
"""

# Decoded topic messages: athlete_id must be a JSON integer, text fields give
# their text, other JSON values their JSON text; non-objects give NULLs. The
# nested selects make `o` NULL unless the value is one JSON object, so no JSON
# function ever sees malformed text.


def _json_text(field: str) -> str:
    jt = f"json_type(o, '$.{field}')"
    return (
        f"(CASE WHEN {jt} IS NULL OR {jt} = 'NULL' THEN NULL "
        f"WHEN {jt} = 'VARCHAR' THEN json_extract_string(o, '$.{field}') "
        f"ELSE CAST(json_extract(o, '$.{field}') AS VARCHAR) END)"
    )


DECODED_MESSAGES = f"""
SELECT "partition", "offset", "timestamp", value, o IS NOT NULL AS is_object,
  (CASE WHEN json_type(o, '$.athlete_id') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(json_extract(o, '$.athlete_id') AS BIGINT) END) AS athlete_id,
  {_json_text('sport')} AS sport,
  {_json_text('medal')} AS medal
FROM (
  SELECT *, (CASE WHEN json_type(j) = 'OBJECT' THEN j END) AS o
  FROM (SELECT *, (CASE WHEN json_valid(t) THEN t END) AS j
        FROM (SELECT *, decode(value) AS t FROM result_messages)))
"""

STREAM_MESSAGES = f"""
SELECT "partition", "offset", athlete_id, sport,
       {medal_rule('medal', ('na', 'none', 'null'))} AS medal
FROM ({DECODED_MESSAGES})
WHERE athlete_id IS NOT NULL AND sport IS NOT NULL
"""


def group_means_sql(results_sql: str, bio_sql: str, measures_first: str = "height") -> str:
    """SQL: rounded means per (sport, medal, sex, country_noc) over pairs."""
    order = ("height", "weight") if measures_first == "height" else ("weight", "height")
    cols = ", ".join(f"{half_up_mean('b.' + m)} AS avg_{m}" for m in order)
    return f"""
SELECT r.sport, r.medal, b.sex, b.country_noc, {cols}
FROM ({results_sql}) r JOIN ({bio_sql}) b ON r.athlete_id = b.athlete_id
GROUP BY ALL
"""
