"""Reference SQL fragments (DuckDB) shared by the queries' reference SQL.

Views named like the input tables are expected: ``raw_observations``,
``api_responses`` and ``series_catalog``.
"""


def value_sql(column: str) -> str:
    """Decimal text with a point, or a spelling of infinity or NaN, as a double."""
    text = f"trim({column}, E' \\t\\n\\r\\f\\x0B')"
    return (
        f"CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({text} AS DOUBLE) "
        f"WHEN lower({text}) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('infinity' AS DOUBLE) "
        f"WHEN lower({text}) IN ('-inf', '-infinity') THEN CAST('-infinity' AS DOUBLE) "
        f"WHEN lower({text}) = 'nan' OR {text} IN ('+NaN', '-NaN') THEN CAST('nan' AS DOUBLE) END"
    )


def day_first_date_sql(column: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({column}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
        f"AND substr({column}, 7, 4) <> '0000' "
        f"THEN CAST(try_strptime({column}, '%d/%m/%Y') AS DATE) END"
    )


# Silver typing: strict dd/MM/yyyy dates and decimal-with-point values.
TYPED_OBSERVATIONS_SQL = f"""
SELECT series_code, {day_first_date_sql('data')} AS obs_date, {value_sql('valor')} AS value,
       batch_id, line_no, landed_at, data, valor, source_file
FROM raw_observations
"""

VALID_OBSERVATIONS_SQL = f"""
SELECT * FROM ({TYPED_OBSERVATIONS_SQL}) t
WHERE obs_date IS NOT NULL AND value IS NOT NULL AND isfinite(value)
"""

# Current value per (series_code, obs_date): latest landed_at, then batch_id, then line_no.
CURRENT_OBSERVATIONS_SQL = f"""
SELECT series_code, obs_date, value, landed_at, batch_id, line_no,
       count(*) OVER (PARTITION BY series_code, obs_date) AS n_valid
FROM ({VALID_OBSERVATIONS_SQL}) v
QUALIFY row_number() OVER (PARTITION BY series_code, obs_date
                           ORDER BY landed_at DESC, batch_id DESC, line_no DESC) = 1
"""


def exact_mean_sql(column: str) -> str:
    """Mean with an exact decimal sum, as the library computes it."""
    return f"CAST(SUM(TRY_CAST(CAST({column} AS VARCHAR) AS DECIMAL(38, 18))) AS DOUBLE) / COUNT({column})"


def utc_date_sql(column: str) -> str:
    return f"CAST(timezone('UTC', {column}) AS DATE)"


def normalized_periodicity_sql(column: str) -> str:
    folded = f"lower(regexp_replace({column}, '^\\s+|\\s+$', '', 'g'))"
    return (
        f"CASE WHEN {folded} IN ('d', 'diária', 'diaria') THEN 'D' "
        f"WHEN {folded} IN ('m', 'mensal') THEN 'M' END"
    )


# Distinct responses with their acceptance: status 200 and a JSON array of objects.
RESPONSE_OUTCOMES_SQL = r"""
SELECT *,
       CASE WHEN http_status IS NULL THEN 'timeout'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN NOT accepted THEN 'bad_body' END AS reason
FROM (SELECT *,
             coalesce(CASE WHEN http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
                           THEN coalesce(list_bool_and(list_transform(CAST(json_extract(body, '$[*]') AS JSON[]),
                                                                      lambda x: json_type(x) = 'OBJECT')), true)
                      END, false) AS accepted
      FROM (SELECT * FROM api_responses QUALIFY row_number() OVER (PARTITION BY response_id) = 1) d) o
"""

ACCEPTED_RECORDS_SQL = f"""
SELECT response_id, series_code, requested_at, CAST(i + 1 AS INTEGER) AS position,
       json_extract_string(body, '$[' || i || '].data') AS data,
       json_extract_string(body, '$[' || i || '].valor') AS valor
FROM (SELECT * FROM ({RESPONSE_OUTCOMES_SQL}) a WHERE accepted) o,
     range(CAST(CASE WHEN accepted THEN json_array_length(body) ELSE 0 END AS BIGINT)) t(i)
"""


# Typed, valid records of accepted responses.
VALID_API_RECORDS_SQL = f"""
SELECT * FROM (
  SELECT response_id, position, series_code, requested_at,
         {day_first_date_sql('data')} AS obs_date, {value_sql('valor')} AS value
  FROM ({ACCEPTED_RECORDS_SQL}) r) t
WHERE obs_date IS NOT NULL AND value IS NOT NULL AND isfinite(value)
"""

CURRENT_API_VALUES_SQL = f"""
SELECT series_code, obs_date, value, requested_at AS updated_at, response_id, position FROM ({VALID_API_RECORDS_SQL}) v
QUALIFY row_number() OVER (PARTITION BY series_code, obs_date
                           ORDER BY requested_at DESC, response_id DESC, position DESC) = 1
"""

