"""The daily jobs restated as DuckDB SQL, as an independent check of the Spark plans.

Each constant is one query over views named after the feed tables
(``rain_log``, ``temp_log``, ...).  They state what the jobs return in plain
SQL, without sharing any code with the Spark implementation, and the test
suite compares both on the same tables.  :data:`ORACLES` maps job names to
their SQL.
"""

from __future__ import annotations

# Regular expressions (RE2 syntax) for the spellings and for plain decimals.
_D, _Y = "([0-9]{1,2})", "([0-9]{4})"
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DAY_SLASH = rf"^{_D}/{_D}/{_Y}$"
MINUTE_SLASH = rf"^{_D}/{_D}/{_Y} {_D}:{_D}$"
DAY_OPT_MINUTE = rf"^{_D}/{_D}/{_Y}( {_D}:{_D})?$"
DMY_SLASH_MIXED = rf"^{_D}/{_D}/{_Y}( {_D}:{_D}(:{_D})?)?$"
DMY_DASH_MIXED = rf"^{_D}-{_D}-{_Y}( {_D}:{_D}(:{_D})?)?$"
YMD_MIXED = rf"^{_Y}-{_D}-{_D}( {_D}:{_D}(:{_D})?)?$"

MISSING = "('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None')"


def trimmed(col: str) -> str:
    return rf"regexp_replace({col}, '^\s+|\s+$', '', 'g')"


def number(col: str) -> str:
    t = trimmed(col)
    return (f"(CASE WHEN regexp_matches({t}, '{DECIMAL}') AND isfinite(TRY_CAST({t} AS DOUBLE)) "
            f"THEN TRY_CAST({t} AS DOUBLE) END)")


def _part(col: str, pattern: str, idx: int | None) -> str:
    if idx is None:
        return "0"
    return f"COALESCE(TRY_CAST(NULLIF(regexp_extract({col}, '{pattern}', {idx}), '') AS INTEGER), 0)"


def timestamp(col: str, pattern: str, y: int, m: int, d: int, h=None, mi=None, s=None) -> str:
    parts = {k: _part(col, pattern, i) for k, i in dict(y=y, m=m, d=d, h=h, mi=mi, s=s).items()}
    return (f"(CASE WHEN regexp_matches({col}, '{pattern}') AND {parts['h']} < 24 AND {parts['mi']} < 60 "
            f"AND {parts['s']} < 60 THEN try(make_timestamp({parts['y']}, {parts['m']}, {parts['d']}, "
            f"{parts['h']}, {parts['mi']}, {parts['s']})) END)")


def day_slash(col: str) -> str:
    return f"CAST({timestamp(col, DAY_SLASH, 3, 2, 1)} AS DATE)"


def minute_slash(col: str) -> str:
    return timestamp(col, MINUTE_SLASH, 3, 2, 1, 4, 5)


def phenomena_time(col: str) -> str:
    return (f"COALESCE({timestamp(col, DMY_SLASH_MIXED, 3, 2, 1, 5, 6, 8)}, "
            f"{timestamp(col, DMY_DASH_MIXED, 3, 2, 1, 5, 6, 8)}, {timestamp(col, YMD_MIXED, 1, 2, 3, 5, 6, 8)})")


def blank(col: str) -> str:
    return f"({col} IS NULL OR {trimmed(col)} = '')"


def _range_band(value: str, null_label: str = "NULL") -> str:
    return (f"CASE WHEN {value} IS NULL THEN {null_label} WHEN {value} < lo + (hi - lo) * 1 / 3 THEN 'Baja' "
            f"WHEN {value} < lo + (hi - lo) * 2 / 3 THEN 'Media' ELSE 'Alta' END")


def _sector(deg: str) -> str:
    idx = f"CAST(((round_even({deg} / 45.0, 0) % 8) + 8) % 8 AS INTEGER)"
    return f"(['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW'])[{idx} + 1]"


# Common table expressions, one per daily table ---------------------------------

RAIN_DAILY_CTE = f"""rain_rows AS (
    SELECT station_id, {day_slash('day_text')} AS day, COALESCE({number('amount_text')}, 0.0) AS rain_mm
    FROM rain_log WHERE NOT {blank('day_text')}
), rain_daily AS (
    SELECT station_id, day, min(rain_mm) AS rain_mm, CAST(min(rain_mm) >= 1.0 AS INTEGER) AS rainy
    FROM rain_rows GROUP BY station_id, day
)"""

RAIN_FEATURES_CTE = """rain_features AS (
    SELECT d.station_id, d.day, d.rain_mm, d.rainy, n.rainy AS rain_tomorrow
    FROM rain_daily d JOIN rain_daily n ON n.station_id = d.station_id AND n.day = d.day + INTERVAL 1 DAY
)"""

RAIN_FEATURES_LITERAL_CTE = """rain_features_literal AS (
    SELECT * FROM (
        SELECT station_id, day, rain_mm, rainy,
               lead(rainy) OVER (PARTITION BY station_id ORDER BY day) AS rain_tomorrow
        FROM rain_daily) WHERE rain_tomorrow IS NOT NULL
)"""

_LUNAR = """(CASE CAST(((CAST(round_even(8.0 * (c - floor(c)), 0) AS INTEGER) % 8) + 8) % 8 // 2 AS INTEGER)
        WHEN 0 THEN 'Luna Nueva' WHEN 1 THEN 'Cuarto Creciente' WHEN 2 THEN 'Luna Llena'
        ELSE 'Cuarto Menguante' END)"""


def calendar_cte(source: str, name: str = "calendar") -> str:
    return f"""{name}_parts AS (
    SELECT station_id, day, month(day) * 100 + day(day) AS k,
           CAST(CASE WHEN month(day) < 3 THEN year(day) - 1 ELSE year(day) END AS DOUBLE) AS y,
           CAST(CASE WHEN month(day) < 3 THEN month(day) + 12 ELSE month(day) END AS DOUBLE) AS m,
           CAST(day(day) AS DOUBLE) AS d
    FROM {source}
), {name}_cycles AS (
    SELECT *, ((CAST(365.25 AS DOUBLE) * y + CAST(30.6 AS DOUBLE) * (m + 1.0)) + d
               - CAST(694039.09 AS DOUBLE)) / CAST(29.5305882 AS DOUBLE) AS c
    FROM {name}_parts
), {name} AS (
    SELECT station_id, day,
           CASE WHEN k < 320 THEN 'Verano' WHEN k < 621 THEN 'Otoño' WHEN k < 922 THEN 'Invierno'
                WHEN k < 1221 THEN 'Primavera' ELSE 'Verano' END AS season,
           {_LUNAR} AS lunar_phase
    FROM {name}_cycles
)"""


def temperature_cte(fill: bool, null_label: str, name: str = "temperature_features") -> str:
    tmax = "COALESCE(r.tmax, s.mean_tmax)" if fill else "r.tmax"
    tmin = "COALESCE(r.tmin, s.mean_tmin)" if fill else "r.tmin"
    return f"""{name}_rows AS (
    SELECT DISTINCT station_id, {day_slash('day_text')} AS day,
           {number('tmax_text')} AS tmax, {number('tmin_text')} AS tmin
    FROM temp_log WHERE {day_slash('day_text')} IS NOT NULL
), {name}_means AS (
    SELECT station_id, avg(tmax) AS mean_tmax, avg(tmin) AS mean_tmin FROM {name}_rows GROUP BY station_id
), {name}_mid AS (
    SELECT r.station_id, r.day, {tmax} AS tmax, {tmin} AS tmin, ({tmax} + {tmin}) / 2 AS tmean
    FROM {name}_rows r JOIN {name}_means s USING (station_id)
), {name}_cuts AS (
    SELECT station_id, min(tmean) AS lo, max(tmean) AS hi FROM {name}_mid GROUP BY station_id
), {name} AS (
    SELECT m.station_id, m.day, m.tmax, m.tmin, m.tmean, {_range_band('m.tmean', null_label)} AS temp_band
    FROM {name}_mid m LEFT JOIN {name}_cuts c USING (station_id)
)"""


def humidity_cte(null_label: str = "NULL", name: str = "humidity_features") -> str:
    return f"""{name}_daily AS (
    SELECT station_id, CAST({minute_slash('ts_text')} AS DATE) AS day, avg({number('humidity_text')}) AS humidity
    FROM humidity_log WHERE {minute_slash('ts_text')} IS NOT NULL GROUP BY 1, 2
), {name}_cuts AS (
    SELECT station_id, min(humidity) AS lo, max(humidity) AS hi FROM {name}_daily GROUP BY station_id
), {name} AS (
    SELECT d.station_id, d.day, d.humidity, {_range_band('d.humidity', null_label)} AS humidity_band
    FROM {name}_daily d LEFT JOIN {name}_cuts c USING (station_id)
)"""


WIND_FEATURES_CTE = f"""wind_rows AS (
    SELECT station_id, CAST({minute_slash('ts_text')} AS DATE) AS day, {_sector(number('direction_text'))} AS sector
    FROM wind_log WHERE {minute_slash('ts_text')} IS NOT NULL
), wind_counts AS (
    SELECT station_id, day, sector, count(*) AS n FROM wind_rows WHERE sector IS NOT NULL GROUP BY 1, 2, 3
), wind_best AS (
    SELECT station_id, day, sector FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id, day ORDER BY n DESC, sector) AS rk FROM wind_counts)
    WHERE rk = 1
), wind_features AS (
    SELECT DISTINCT r.station_id, r.day, b.sector AS wind_sector
    FROM wind_rows r LEFT JOIN wind_best b USING (station_id, day)
)"""

WIND_DAILY_CTE = f"""wind_script_rows AS (
    SELECT station_id, CAST({timestamp('ts_text', DAY_OPT_MINUTE, 3, 2, 1, 5, 6)} AS DATE) AS day,
           CASE WHEN direction_text IS NULL OR direction_text IN {MISSING} THEN NULL ELSE direction_text END AS direction
    FROM wind_log
), wind_script_counts AS (
    SELECT station_id, day, direction, count(*) AS n FROM wind_script_rows
    WHERE day IS NOT NULL AND direction IS NOT NULL GROUP BY 1, 2, 3
), wind_script_mode AS (
    SELECT station_id, day, direction AS wind_mode FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id, day ORDER BY n DESC, direction) AS rk
        FROM wind_script_counts) WHERE rk = 1
), wind_script_days AS (
    SELECT DISTINCT r.station_id, r.day, m.wind_mode
    FROM wind_script_rows r LEFT JOIN wind_script_mode m USING (station_id, day) WHERE r.day IS NOT NULL
), wind_daily AS (
    SELECT station_id, day, wind_mode, {number('wind_mode')} AS wind_deg, {_sector(number('wind_mode'))} AS wind_sector
    FROM wind_script_days WHERE {number('wind_mode')} IS NOT NULL
)"""


def thunder_cte(literal: bool, name: str = "thunder_daily") -> str:
    ts = day_slash("ts_text") if literal else f"CAST({phenomena_time('ts_text')} AS DATE)"
    return f"""{name} AS (
    SELECT station_id, day, CAST(max(CASE WHEN code = 17 THEN 1 ELSE 0 END) AS INTEGER) AS thunder FROM (
        SELECT station_id, {ts} AS day, {number('code_text')} AS code FROM phenomena_log)
    WHERE day IS NOT NULL GROUP BY station_id, day
)"""


def feature_table_sql(literal: bool) -> str:
    rain = "rain_features_literal" if literal else "rain_features"
    null_label = "'Alta'" if literal else "NULL"
    ctes = [RAIN_DAILY_CTE, RAIN_FEATURES_LITERAL_CTE if literal else RAIN_FEATURES_CTE,
            calendar_cte(rain), temperature_cte(not literal, null_label), humidity_cte(null_label),
            WIND_FEATURES_CTE, thunder_cte(literal)]
    return "WITH " + ",\n".join(ctes) + f""",
keys AS (
    SELECT station_id, day FROM {rain} UNION SELECT station_id, day FROM temperature_features
    UNION SELECT station_id, day FROM humidity_features UNION SELECT station_id, day FROM wind_features
    UNION SELECT station_id, day FROM thunder_daily
)
SELECT k.station_id, k.day, r.rainy, t.temp_band, h.humidity_band, w.wind_sector, th.thunder,
       c.season, c.lunar_phase, r.rain_tomorrow
FROM keys k
LEFT JOIN {rain} r USING (station_id, day)
LEFT JOIN temperature_features t USING (station_id, day)
LEFT JOIN humidity_features h USING (station_id, day)
LEFT JOIN wind_features w USING (station_id, day)
LEFT JOIN thunder_daily th USING (station_id, day)
LEFT JOIN calendar c USING (station_id, day)"""


def _complete(sql: str) -> str:
    cols = ["station_id", "day", "rainy", "temp_band", "humidity_band", "wind_sector", "thunder",
            "season", "lunar_phase", "rain_tomorrow"]
    return f"SELECT * FROM ({sql}) WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in cols)


RAIN_DAILY = f"WITH {RAIN_DAILY_CTE} SELECT * FROM rain_daily"
RAIN_FEATURES = f"WITH {RAIN_DAILY_CTE}, {RAIN_FEATURES_CTE} SELECT * FROM rain_features"
RAIN_FEATURES_LITERAL = f"WITH {RAIN_DAILY_CTE}, {RAIN_FEATURES_LITERAL_CTE} SELECT * FROM rain_features_literal"
CALENDAR_FEATURES = (f"WITH {RAIN_DAILY_CTE}, {RAIN_FEATURES_CTE}, {calendar_cte('rain_features')} "
                     "SELECT * FROM calendar")
TEMPERATURE_FEATURES = f"WITH {temperature_cte(True, 'NULL')} SELECT * FROM temperature_features"
TEMPERATURE_FEATURES_LITERAL = f"WITH {temperature_cte(False, chr(39) + 'Alta' + chr(39))} SELECT * FROM temperature_features"
HUMIDITY_FEATURES = f"WITH {humidity_cte()} SELECT * FROM humidity_features"
HUMIDITY_FEATURES_LITERAL = f"WITH {humidity_cte(chr(39) + 'Alta' + chr(39))} SELECT * FROM humidity_features"
WIND_FEATURES = f"WITH {WIND_FEATURES_CTE} SELECT * FROM wind_features"
WIND_DAILY = f"WITH {WIND_DAILY_CTE} SELECT * FROM wind_daily"
THUNDER_DAILY = f"WITH {thunder_cte(False)} SELECT * FROM thunder_daily"
THUNDER_DAILY_LITERAL = f"WITH {thunder_cte(True)} SELECT * FROM thunder_daily"
FEATURE_TABLE = feature_table_sql(False)
FEATURE_TABLE_LITERAL = feature_table_sql(True)
TRAINING_SET = _complete(FEATURE_TABLE)
TRAINING_SET_LITERAL = _complete(FEATURE_TABLE_LITERAL)



# Reports over the daily tables ----------------------------------------------

RAIN_CLASS_BALANCE = (f"WITH {RAIN_DAILY_CTE} SELECT station_id, rainy, count(*) AS days FROM rain_daily "
                      "GROUP BY station_id, rainy ORDER BY station_id, days DESC, rainy")

THUNDER_SUMMARY = f"""WITH {thunder_cte(False)}
SELECT station_id, count(*) AS days, count_if(thunder = 1) AS thunder_days,
       count(*) - count_if(thunder = 1) AS quiet_days, 100.0 * count_if(thunder = 1) / count(*) AS pct_thunder
FROM thunder_daily GROUP BY station_id"""


def _cuts(ctes: str, table: str, value: str) -> str:
    return f"""WITH {ctes}
SELECT station_id, min({value}) AS lo, max({value}) AS hi,
       min({value}) + (max({value}) - min({value})) / 3 AS low_cut,
       min({value}) + 2 * (max({value}) - min({value})) / 3 AS high_cut, count({value}) AS days
FROM {table} WHERE {value} IS NOT NULL GROUP BY station_id"""


TEMPERATURE_CUTS = _cuts(temperature_cte(True, "NULL"), "temperature_features", "tmean")
HUMIDITY_CUTS = _cuts(humidity_cte(), "humidity_features", "humidity")

_FEED_DAYS = "WITH " + ",\n".join([
    RAIN_DAILY_CTE, temperature_cte(True, "NULL"), humidity_cte(), WIND_FEATURES_CTE, thunder_cte(False),
]) + """,
feed_days AS (
    SELECT DISTINCT * FROM (
        SELECT 'rain' AS feed, station_id, day FROM rain_daily
        UNION ALL SELECT 'temperature', station_id, day FROM temperature_features
        UNION ALL SELECT 'humidity', station_id, day FROM humidity_features
        UNION ALL SELECT 'wind', station_id, day FROM wind_features
        UNION ALL SELECT 'thunder', station_id, day FROM thunder_daily)
)"""

CALENDAR_COVERAGE = _FEED_DAYS + """
SELECT feed, station_id, min(day) AS first_day, max(day) AS last_day,
       CAST(datediff('day', min(day), max(day)) + 1 AS INTEGER) AS span_days, count(*) AS present_days,
       datediff('day', min(day), max(day)) + 1 - count(*) AS missing_days
FROM feed_days GROUP BY feed, station_id"""

CALENDAR_GAPS = _FEED_DAYS + """
SELECT feed, station_id, CAST(day + 1 AS DATE) AS gap_start, CAST(next_day - 1 AS DATE) AS gap_end,
       CAST(next_day - day - 1 AS INTEGER) AS gap_days
FROM (SELECT *, lead(day) OVER (PARTITION BY feed, station_id ORDER BY day) AS next_day FROM feed_days)
WHERE next_day - day > 1"""

TRAINING_LOSS = f"""WITH aligned AS ({FEATURE_TABLE}), complete AS ({TRAINING_SET}),
a AS (SELECT station_id, count(*) AS aligned_rows FROM aligned GROUP BY ROLLUP (station_id)),
c AS (SELECT station_id, count(*) AS complete_rows FROM complete GROUP BY ROLLUP (station_id)),
counts AS (
    SELECT a.station_id, a.aligned_rows, COALESCE(c.complete_rows, 0) AS complete_rows
    FROM a LEFT JOIN c ON a.station_id IS NOT DISTINCT FROM c.station_id
)
SELECT station_id, aligned_rows, complete_rows, (1 - complete_rows / aligned_rows) * 100 AS loss_pct,
       printf('%.2f%%', round_even((1 - complete_rows / aligned_rows) * 100, 2)) AS loss_text
FROM counts"""

FEATURE_LABEL_RATES = f"""WITH training AS ({TRAINING_SET}),
long AS (
    SELECT station_id, 'rainy' AS feature, CAST(rainy AS VARCHAR) AS value, rain_tomorrow FROM training
    UNION ALL SELECT station_id, 'temp_band', temp_band, rain_tomorrow FROM training
    UNION ALL SELECT station_id, 'humidity_band', humidity_band, rain_tomorrow FROM training
    UNION ALL SELECT station_id, 'wind_sector', wind_sector, rain_tomorrow FROM training
    UNION ALL SELECT station_id, 'thunder', CAST(thunder AS VARCHAR), rain_tomorrow FROM training
    UNION ALL SELECT station_id, 'season', season, rain_tomorrow FROM training
    UNION ALL SELECT station_id, 'lunar_phase', lunar_phase, rain_tomorrow FROM training
)
SELECT station_id, feature, value, count(*) AS days, CAST(sum(rain_tomorrow) AS BIGINT) AS rain_days,
       sum(rain_tomorrow) / count(*) AS rain_share
FROM long GROUP BY station_id, feature, value"""

# Daily temperature with fixed bands, and the chart series over it.
TEMPERATURE_DAILY_CTE = temperature_cte(True, "NULL", name="temperature_filled") + """,
temperature_daily AS (
    SELECT station_id, day, tmax, tmin, tmean,
           CASE WHEN tmean IS NULL THEN NULL WHEN tmean < 10 THEN 'Baja' WHEN tmean < 25 THEN 'Templado'
                ELSE 'Alta' END AS temp_band
    FROM temperature_filled
)"""

TEMPERATURE_DAILY = f"WITH {TEMPERATURE_DAILY_CTE} SELECT * FROM temperature_daily"
TEMPERATURE_SERIES = (f"WITH {TEMPERATURE_DAILY_CTE} SELECT station_id, day, tmean, 10.0 AS low_cut, "
                      "25.0 AS high_cut FROM temperature_daily ORDER BY station_id, day")

# Cleaned sub-daily layers, one row per readable input row.
HUMIDITY_READINGS = f"""SELECT station_id, ts, CAST(ts AS DATE) AS day, humidity, received_at FROM (
    SELECT station_id, {minute_slash('ts_text')} AS ts, {number('humidity_text')} AS humidity, received_at
    FROM humidity_log) WHERE ts IS NOT NULL"""

WIND_READINGS = f"""SELECT station_id, ts, CAST(ts AS DATE) AS day, degrees, {_sector('degrees')} AS sector, received_at
FROM (SELECT station_id, {minute_slash('ts_text')} AS ts, {number('direction_text')} AS degrees, received_at
      FROM wind_log) WHERE ts IS NOT NULL"""

PHENOMENA_READINGS = f"""SELECT station_id, ts, CAST(ts AS DATE) AS day, code,
       CASE WHEN code = 17 THEN 1 ELSE 0 END AS thunder, remark, received_at
FROM (SELECT station_id, {phenomena_time('ts_text')} AS ts, {number('code_text')} AS code, remark, received_at
      FROM phenomena_log) WHERE ts IS NOT NULL"""

# Where two variants of a daily job disagree (a null differs from any value).
THUNDER_VARIANT_DIFF = f"""WITH {thunder_cte(False)}, {thunder_cte(True, name="thunder_literal")}
SELECT COALESCE(c.station_id, l.station_id) AS station_id, COALESCE(c.day, l.day) AS day,
       c.thunder, l.thunder AS thunder_literal
FROM thunder_daily c FULL OUTER JOIN thunder_literal l ON c.station_id = l.station_id AND c.day = l.day
WHERE c.thunder IS DISTINCT FROM l.thunder"""

WIND_VARIANT_DIFF = f"""WITH {WIND_DAILY_CTE}, {WIND_FEATURES_CTE}
SELECT COALESCE(d.station_id, f.station_id) AS station_id, COALESCE(d.day, f.day) AS day,
       d.wind_sector AS script_sector, f.wind_sector AS notebook_sector
FROM wind_daily d FULL OUTER JOIN wind_features f ON d.station_id = f.station_id AND d.day = f.day
WHERE d.wind_sector IS DISTINCT FROM f.wind_sector"""

_TABLE_COLUMNS = ["rainy", "temp_band", "humidity_band", "wind_sector", "thunder", "season", "lunar_phase",
                  "rain_tomorrow"]
_FEATURES = _TABLE_COLUMNS[:-1]

SEMANTICS_DIFF = f"""WITH c AS ({FEATURE_TABLE}), l AS ({FEATURE_TABLE_LITERAL}),
both_sides AS (
    SELECT COALESCE(c.station_id, l.station_id) AS station_id, COALESCE(c.day, l.day) AS day,
           concat_ws(',', {", ".join(f"CASE WHEN c.{x} IS DISTINCT FROM l.{x} THEN '{x}' END" for x in _TABLE_COLUMNS)})
           AS columns_changed
    FROM c FULL OUTER JOIN l ON c.station_id = l.station_id AND c.day = l.day
)
SELECT * FROM both_sides WHERE columns_changed <> ''"""


def _mode_cte(column: str) -> str:
    return f"""mode_{column} AS (
    SELECT station_id, value AS mode_{column} FROM (
        SELECT station_id, {column} AS value,
               row_number() OVER (PARTITION BY station_id ORDER BY count(*) DESC, {column}) AS rk
        FROM ft WHERE {column} IS NOT NULL GROUP BY station_id, {column})
    WHERE rk = 1
)"""


FEATURE_TABLE_IMPUTED = f"""WITH ft AS ({FEATURE_TABLE}), stations AS (SELECT DISTINCT station_id FROM ft),
{", ".join(_mode_cte(x) for x in _FEATURES)}
SELECT ft.station_id, ft.day, {", ".join(f"COALESCE(ft.{x}, m_{x}.mode_{x}) AS {x}" for x in _FEATURES)},
       ft.rain_tomorrow
FROM ft {" ".join(f"LEFT JOIN mode_{x} m_{x} ON m_{x}.station_id = ft.station_id" for x in _FEATURES)}"""

STATION_YEAR_SUMMARY = "WITH " + ",\n".join([RAIN_DAILY_CTE, thunder_cte(False), temperature_cte(True, "NULL")]) + f""",
aligned AS ({FEATURE_TABLE}),
parts AS (
    SELECT station_id, day, rainy, NULL::INTEGER AS thunder, NULL::DOUBLE AS tmean, NULL::INTEGER AS complete
    FROM rain_daily
    UNION ALL SELECT station_id, day, NULL, thunder, NULL, NULL FROM thunder_daily
    UNION ALL SELECT station_id, day, NULL, NULL, tmean, NULL FROM temperature_features
    UNION ALL SELECT station_id, day, NULL, NULL, NULL,
        CASE WHEN {" AND ".join(f"{c} IS NOT NULL" for c in ["station_id", "day", *_TABLE_COLUMNS])} THEN 1 ELSE 0 END
    FROM aligned
)
SELECT station_id, CAST(year(day) AS INTEGER) AS year,
       count(rainy) AS rain_days, CAST(COALESCE(sum(rainy), 0) AS BIGINT) AS rainy_days,
       sum(rainy) / count(rainy) AS rainy_share,
       count(thunder) AS phenomena_days, CAST(COALESCE(sum(thunder), 0) AS BIGINT) AS thunder_days,
       avg(tmean) AS mean_tmean,
       count(complete) AS aligned_days, CAST(COALESCE(sum(complete), 0) AS BIGINT) AS complete_days,
       sum(complete) / count(complete) AS completeness
FROM parts GROUP BY station_id, year(day)"""

# Quarantine and validation reports over the raw feeds ---------------------------

_READING_CELLS = [("rain_log", "amount_text"), ("temp_log", "tmax_text"), ("temp_log", "tmin_text"),
                  ("humidity_log", "humidity_text"), ("wind_log", "direction_text"), ("phenomena_log", "code_text")]

VALUE_REJECTS = "WITH cells AS (\n    " + "\n    UNION ALL ".join(
    f"SELECT '{t}.{c}' AS column_name, station_id, {c} AS raw_text FROM {t}" for t, c in _READING_CELLS
) + f"""
)
SELECT column_name, station_id, raw_text, count(*) AS rows FROM cells
WHERE raw_text IS NOT NULL AND raw_text NOT IN {MISSING} AND {number('raw_text')} IS NULL
GROUP BY column_name, station_id, raw_text"""

_TIME_TEXTS = [("rain", "rain_log", "day_text", day_slash), ("temperature", "temp_log", "day_text", day_slash),
               ("humidity", "humidity_log", "ts_text", minute_slash), ("wind", "wind_log", "ts_text", minute_slash),
               ("phenomena", "phenomena_log", "ts_text", phenomena_time)]

DATE_REJECTS = "\nUNION ALL\n".join(
    f"SELECT '{feed}' AS feed, station_id, {c} AS raw_text, count(*) AS rows FROM {t} "
    f"WHERE NOT {blank(c)} AND {read(c)} IS NULL GROUP BY station_id, {c}"
    for feed, t, c, read in _TIME_TEXTS
)

DUPLICATE_STATION_DAYS = f"""WITH rain_rows AS (
    SELECT station_id, {day_slash('day_text')} AS day, COALESCE({number('amount_text')}, 0.0) AS rain_mm FROM rain_log
), temp_rows AS (
    SELECT station_id, {day_slash('day_text')} AS day, {number('tmax_text')} AS tmax, {number('tmin_text')} AS tmin
    FROM temp_log
), rain_versions AS (
    SELECT station_id, day, rain_mm, count(*) AS n FROM rain_rows WHERE day IS NOT NULL GROUP BY station_id, day, rain_mm
), temp_versions AS (
    SELECT station_id, day, tmax, tmin, count(*) AS n FROM temp_rows WHERE day IS NOT NULL
    GROUP BY station_id, day, tmax, tmin
)
SELECT 'rain' AS feed, station_id, day, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions
FROM rain_versions GROUP BY station_id, day HAVING sum(n) >= 2
UNION ALL
SELECT 'temperature', station_id, day, CAST(sum(n) AS BIGINT), count(*)
FROM temp_versions GROUP BY station_id, day HAVING sum(n) >= 2"""

_ARRIVALS = [("humidity", "humidity_log", minute_slash), ("wind", "wind_log", minute_slash),
             ("phenomena", "phenomena_log", phenomena_time)]

LATE_ARRIVAL_REPORT = "\nUNION ALL\n".join(
    f"""SELECT '{feed}' AS feed, station_id, count(*) AS rows,
       count_if(received_at >= CAST(CAST(ts AS DATE) + INTERVAL 3 DAY AS TIMESTAMP)) AS late_rows,
       max(datediff('microsecond', ts, received_at) / 3.6e9) AS max_delay_hours
FROM (SELECT station_id, {read('ts_text')} AS ts, received_at FROM {t}) WHERE ts IS NOT NULL GROUP BY station_id"""
    for feed, t, read in _ARRIVALS
)

# Two observatories -------------------------------------------------------------

WORKBOOK_READINGS_CTE = """choice AS (
    SELECT workbook, bool_or(sheet_name = 'HR') AS by_name FROM twin_humidity GROUP BY workbook
), workbook_readings AS (
    SELECT t.workbook, t.row_no, t.station_id, t.ts, t.humidity_1, t.humidity_2
    FROM twin_humidity t JOIN choice c USING (workbook)
    WHERE CASE WHEN c.by_name THEN t.sheet_name = 'HR' ELSE t.sheet_index = 2 END
)"""

# The humid-day jobs' default owner and run date, as the registered jobs publish them.
HUMID_DAYS_CTE = WORKBOOK_READINGS_CTE + """, humidity_means AS (
    SELECT station_id, avg(humidity_1) AS m1, avg(humidity_2) AS m2 FROM workbook_readings GROUP BY station_id
), humid_flags AS (
    SELECT r.station_id, CAST(r.ts AS DATE) AS day,
           CASE WHEN COALESCE(r.humidity_1, m.m1) >= 60 THEN 1 ELSE 0 END AS f1,
           CASE WHEN COALESCE(r.humidity_2, m.m2) >= 60 THEN 1 ELSE 0 END AS f2
    FROM workbook_readings r JOIN humidity_means m USING (station_id) WHERE r.ts IS NOT NULL
), humid_days AS (
    SELECT station_id, day, CAST(round_even(avg(f1), 0) AS INTEGER) AS humid_1,
           CAST(round_even(avg(f2), 0) AS INTEGER) AS humid_2, 'stationframe' AS owner, DATE '2025-01-01' AS run_date
    FROM humid_flags GROUP BY station_id, day
)"""

WORKBOOK_READINGS = f"WITH {WORKBOOK_READINGS_CTE} SELECT * FROM workbook_readings"
HUMID_DAYS = f"WITH {HUMID_DAYS_CTE} SELECT * FROM humid_days"
HUMID_SUMMARY = f"""WITH {HUMID_DAYS_CTE}
SELECT station_id, count(*) AS days, count_if(humid_1 = 1) AS humid_days_1, count_if(humid_2 = 1) AS humid_days_2,
       100.0 * count_if(humid_1 = 1) / count(*) AS pct_1, 100.0 * count_if(humid_2 = 1) / count(*) AS pct_2
FROM humid_days GROUP BY station_id"""
HUMIDITY_DISAGREEMENTS = (f"WITH {HUMID_DAYS_CTE} SELECT station_id, day, humid_1, humid_2 FROM humid_days "
                          "WHERE humid_1 <> humid_2")

# Load profiles: checked columns per feed (text columns end in _text).
_PROFILED = [
    ("rain_log", "rain_log", ["station_id", "day_text", "amount_text"]),
    ("temp_log", "temp_log", ["station_id", "day_text", "tmax_text", "tmin_text"]),
    ("humidity_log", "humidity_log", ["station_id", "ts_text", "humidity_text"]),
    ("wind_log", "wind_log", ["station_id", "ts_text", "direction_text"]),
    ("phenomena_log", "phenomena_log", ["station_id", "ts_text", "code_text"]),
    ("twin_humidity", "workbook_readings", ["ts", "humidity_1", "humidity_2"]),
]


def _missing(col: str) -> str:
    return f"({col} IS NULL OR {col} IN {MISSING})" if col.endswith("_text") else f"({col} IS NULL)"


FEED_ROW_COUNTS = f"WITH {WORKBOOK_READINGS_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{feed}' AS feed, station_id, count(*) AS rows, "
    f"count_if({' OR '.join(_missing(c) for c in cols)}) AS rows_with_missing FROM {src} GROUP BY station_id"
    for feed, src, cols in _PROFILED
)

FEED_NULL_COUNTS = f"WITH {WORKBOOK_READINGS_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{feed}' AS feed, station_id, '{c}' AS column_name, count_if({_missing(c)}) AS missing "
    f"FROM {src} GROUP BY station_id"
    for feed, src, cols in _PROFILED for c in cols
)

# The literal temperature script: no filling, a missing mid-range banded 'Alta'.
TEMPERATURE_DAILY_LITERAL = f"""WITH {temperature_cte(False, "'Alta'", name="temperature_unfilled")}
SELECT station_id, day, tmax, tmin, tmean,
       CASE WHEN tmean IS NULL THEN 'Alta' WHEN tmean < 10 THEN 'Baja' WHEN tmean < 25 THEN 'Templado'
            ELSE 'Alta' END AS temp_band
FROM temperature_unfilled_mid"""

WIND_REJECTS = f"""WITH {WIND_DAILY_CTE}
SELECT station_id, day, wind_mode, CASE WHEN wind_mode IS NULL THEN 'wind_mode' ELSE 'wind_deg' END AS reason
FROM wind_script_days WHERE {number('wind_mode')} IS NULL"""

CALENDAR_DIMENSION = f"""WITH {RAIN_DAILY_CTE}, span AS (
    SELECT 0 AS station_id, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
    FROM rain_daily
), {calendar_cte('span')}
SELECT day, season, lunar_phase FROM calendar"""

FEED_PREVIEW = f"""WITH {RAIN_DAILY_CTE}
SELECT station_id, day, rain_mm, rainy FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY day) AS rn FROM rain_daily)
WHERE rn <= 5 ORDER BY station_id, day"""

# Least-squares fill of one daily temperature from the other, per station.
_COMPLETE = "tmax IS NOT NULL AND tmin IS NOT NULL"
TEMPERATURE_MODEL_FILL = f"""WITH {temperature_cte(False, "NULL", name="model")},
fits AS (
    SELECT station_id, count(*) FILTER (WHERE {_COMPLETE}) AS n,
           var_pop(tmin) FILTER (WHERE {_COMPLETE}) AS var_min, var_pop(tmax) FILTER (WHERE {_COMPLETE}) AS var_max,
           regr_slope(tmax, tmin) AS slope_max, regr_intercept(tmax, tmin) AS icpt_max,
           regr_slope(tmin, tmax) AS slope_min, regr_intercept(tmin, tmax) AS icpt_min
    FROM model_rows GROUP BY station_id
), flagged AS (
    SELECT r.*, f.*,
           r.tmax IS NULL AND r.tmin IS NOT NULL AND f.n >= 2 AND f.var_min > 0 AS tmax_filled,
           r.tmin IS NULL AND r.tmax IS NOT NULL AND f.n >= 2 AND f.var_max > 0 AS tmin_filled
    FROM model_rows r JOIN fits f USING (station_id)
)
SELECT station_id, day,
       CASE WHEN tmax_filled THEN icpt_max + slope_max * tmin ELSE tmax END AS tmax,
       CASE WHEN tmin_filled THEN icpt_min + slope_min * tmax ELSE tmin END AS tmin,
       tmax_filled, tmin_filled
FROM flagged"""

_AGREEMENT_METRICS = [
    ("days", "CAST(days AS VARCHAR)"), ("humid_days_1", "CAST(h1 AS VARCHAR)"), ("humid_days_2", "CAST(h2 AS VARCHAR)"),
    ("disagreeing_days", "CAST(dis AS VARCHAR)"), ("disagreeing_pct", "printf('%.1f', round_even(100.0 * dis / days, 1))"),
    ("run_date", "'2025-01-01'"), ("threshold", "'60%'"),
]
HUMIDITY_AGREEMENT_REPORT = f"""WITH {HUMID_DAYS_CTE}, per_station AS (
    SELECT station_id, count(*) AS days, count_if(humid_1 = 1) AS h1, count_if(humid_2 = 1) AS h2,
           count_if(humid_1 <> humid_2) AS dis
    FROM humid_days GROUP BY station_id
)
""" + "\nUNION ALL\n".join(
    f"SELECT station_id, '{metric}' AS metric, {value} AS value FROM per_station" for metric, value in _AGREEMENT_METRICS
)

# Spelling candidates for format detection, in order of preference, with the
# capture groups of year, month, day, hour and minute (minutes take exactly 2 digits).
_MM = "([0-9]{2})"
_FORMAT_CANDIDATES = [
    ("d/M/yyyy", rf"^{_D}/{_D}/{_Y}$", (3, 2, 1, None, None)),
    ("d/M/yyyy H:mm", rf"^{_D}/{_D}/{_Y} {_D}:{_MM}$", (3, 2, 1, 4, 5)),
    ("d-M-yyyy", rf"^{_D}-{_D}-{_Y}$", (3, 2, 1, None, None)),
    ("d-M-yyyy H:mm", rf"^{_D}-{_D}-{_Y} {_D}:{_MM}$", (3, 2, 1, 4, 5)),
    ("yyyy-M-d", rf"^{_Y}-{_D}-{_D}$", (1, 2, 3, None, None)),
    ("yyyy-M-d H:mm", rf"^{_Y}-{_D}-{_D} {_D}:{_MM}$", (1, 2, 3, 4, 5)),
]


def _format_fits(feed: str, table: str, col: str) -> str:
    fits = ", ".join(f"count_if({timestamp(col, pat, *idx)} IS NOT NULL) AS fit{i}"
                     for i, (_, pat, idx) in enumerate(_FORMAT_CANDIDATES))
    return (f"SELECT '{feed}' AS feed, station_id, count(*) AS checked, {fits} FROM {table} "
            f"WHERE NOT {blank(col)} GROUP BY station_id")


_TOP = "greatest(" + ", ".join(f"fit{i}" for i in range(len(_FORMAT_CANDIDATES))) + ")"
_BEST = "CASE " + " ".join(f"WHEN fit{i} = {_TOP} THEN '{name}'" for i, (name, _, _) in enumerate(_FORMAT_CANDIDATES)) + " END"
DATE_FORMAT_DETECTION = f"""WITH fits AS (
    {_format_fits("temperature", "temp_log", "day_text")}
    UNION ALL
    {_format_fits("wind", "wind_log", "ts_text")}
)
SELECT feed, station_id, checked, {_BEST} AS best_format, checked - {_TOP} AS misfits,
       CASE WHEN checked = {_TOP} THEN {_BEST} END AS format
FROM fits"""

ORACLES = {
    "rain_daily": RAIN_DAILY,
    "rain_features": RAIN_FEATURES,
    "rain_features_literal": RAIN_FEATURES_LITERAL,
    "calendar_features": CALENDAR_FEATURES,
    "temperature_features": TEMPERATURE_FEATURES,
    "temperature_features_literal": TEMPERATURE_FEATURES_LITERAL,
    "humidity_features": HUMIDITY_FEATURES,
    "humidity_features_literal": HUMIDITY_FEATURES_LITERAL,
    "wind_features": WIND_FEATURES,
    "wind_daily": WIND_DAILY,
    "thunder_daily": THUNDER_DAILY,
    "thunder_daily_literal": THUNDER_DAILY_LITERAL,
    "feature_table": FEATURE_TABLE,
    "feature_table_literal": FEATURE_TABLE_LITERAL,
    "training_set": TRAINING_SET,
    "training_set_literal": TRAINING_SET_LITERAL,
    "rain_class_balance": RAIN_CLASS_BALANCE,
    "thunder_summary": THUNDER_SUMMARY,
    "temperature_cuts": TEMPERATURE_CUTS,
    "humidity_cuts": HUMIDITY_CUTS,
    "calendar_coverage": CALENDAR_COVERAGE,
    "calendar_gaps": CALENDAR_GAPS,
    "training_loss": TRAINING_LOSS,
    "feature_label_rates": FEATURE_LABEL_RATES,
    "temperature_daily": TEMPERATURE_DAILY,
    "temperature_series": TEMPERATURE_SERIES,
    "humidity_readings": HUMIDITY_READINGS,
    "wind_readings": WIND_READINGS,
    "phenomena_readings": PHENOMENA_READINGS,
    "thunder_variant_diff": THUNDER_VARIANT_DIFF,
    "wind_variant_diff": WIND_VARIANT_DIFF,
    "semantics_diff": SEMANTICS_DIFF,
    "feature_table_imputed": FEATURE_TABLE_IMPUTED,
    "station_year_summary": STATION_YEAR_SUMMARY,
    "value_rejects": VALUE_REJECTS,
    "date_rejects": DATE_REJECTS,
    "duplicate_station_days": DUPLICATE_STATION_DAYS,
    "late_arrival_report": LATE_ARRIVAL_REPORT,
    "workbook_readings": WORKBOOK_READINGS,
    "humid_days": HUMID_DAYS,
    "humid_summary": HUMID_SUMMARY,
    "humidity_disagreements": HUMIDITY_DISAGREEMENTS,
    "feed_row_counts": FEED_ROW_COUNTS,
    "feed_null_counts": FEED_NULL_COUNTS,
    "temperature_daily_literal": TEMPERATURE_DAILY_LITERAL,
    "wind_rejects": WIND_REJECTS,
    "calendar_dimension": CALENDAR_DIMENSION,
    "feed_preview": FEED_PREVIEW,
    "temperature_model_fill": TEMPERATURE_MODEL_FILL,
    "humidity_agreement_report": HUMIDITY_AGREEMENT_REPORT,
    "date_format_detection": DATE_FORMAT_DETECTION,
}
