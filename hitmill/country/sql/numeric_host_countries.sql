WITH dotted AS (
    SELECT host, count(*) AS requests, TRY_CAST(string_split(host, '.') AS BIGINT[]) AS octets
    FROM lines
    WHERE regexp_full_match(host, '[0-9]{1,3}(\.[0-9]{1,3}){3}')
    GROUP BY host
)
SELECT host, requests, block_id, country
FROM dotted
LEFT JOIN address_blocks
    ON ((octets[1] * 256 + octets[2]) * 256 + octets[3]) * 256 + octets[4]
       BETWEEN first_ip AND last_ip
WHERE list_max(octets) <= 255
QUALIFY row_number() OVER (PARTITION BY host ORDER BY last_ip::HUGEINT - first_ip, block_id) = 1
