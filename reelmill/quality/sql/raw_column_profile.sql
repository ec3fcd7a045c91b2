SELECT tableName, columnName, count(id) - count(raw) AS nullRows,
       count(raw) - count(value) AS emptyRows, count(*) FILTER (raw <> value) AS paddedRows,
       max(length(raw))::INTEGER AS maxLength, count(DISTINCT value) AS distinctValues,
       first(value ORDER BY uses DESC, value) AS topValue, max(uses) AS topRows
FROM (SELECT *, count(value) OVER (PARTITION BY tableName, columnName, value) AS uses
      FROM raw_text_values)
GROUP BY ALL
