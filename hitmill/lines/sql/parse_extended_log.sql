SELECT line_id,
       CASE WHEN m.host = '' THEN 'invalid' WHEN m.extras = '' THEN 'common' ELSE 'combined' END
           AS log_format,
       nullif(m.host, '') AS host,
       nullif(nullif(m.ident, ''), '-') AS ident,
       nullif(nullif(m.auth_user, ''), '-') AS auth_user,
       CASE WHEN m.host <> '' THEN m.ts_text END AS ts_text,
       CASE WHEN m.host <> '' THEN m.request END AS request,
       TRY_CAST(m.status AS INTEGER) AS status,
       TRY_CAST(nullif(m.size, '-') AS BIGINT) AS size,
       CASE WHEN m.extras <> '' THEN nullif(m.referrer, '-') END AS referrer,
       CASE WHEN m.extras <> '' THEN nullif(m.agent, '-') END AS agent
FROM (
    SELECT line_id,
           regexp_extract(
               value,
               '(?s)^([^ ]+) ([^ ]+) ([^ ]+) \[([^\]]*)\] "(.*?)" ([0-9]{3}) ([0-9]{1,12}|-)'
               || '( "([^"]*)" "([^"]*)")?$',
               ['host', 'ident', 'auth_user', 'ts_text', 'request', 'status', 'size', 'extras',
                'referrer', 'agent']) AS m
    FROM access_log
)
