WITH parsed AS (
    SELECT *, count(*) OVER (PARTITION BY tableName, columnName, value) AS uses,
           if(columnName SIMILAR TO '.*(score|rating)',
              try_cast(regexp_extract(value, '^[+-]?[0-9]+(\.[0-9]+)?$') AS DOUBLE),
              try_cast(regexp_extract(value, '^([+-]?[0-9]+)(\.[0-9]+)?$', 1) AS INTEGER)) AS number
    FROM raw_text_values
    WHERE columnName SIMILAR TO '.*(score|rating|year|votes|runtime|runtime_min|person_id)'
      AND NOT (tableName = 'title_rows' AND columnName = 'rating')
)
SELECT tableName, columnName, count(id) - count(value) AS blankRows, count(number) AS readableRows,
       count(value) - count(number) AS unreadableRows,
       min(number) AS minValue, max(number) AS maxValue,
       first(value ORDER BY uses DESC, value) FILTER (value IS NOT NULL AND number IS NULL)
           AS topUnreadable
FROM parsed
GROUP BY ALL
