WITH fetched AS (
    SELECT view.page, asset.path, asset.size
    FROM timed_lines AS asset
    JOIN timed_lines AS view
      ON view.host = asset.host AND view.second BETWEEN asset.second - 10 AND asset.second
    WHERE view.page IS NOT NULL AND asset.method = 'GET' AND asset.status IN (200, 304)
      AND lower(regexp_extract(asset.path, '\.([A-Za-z]+)$', 1))
          IN ('gif', 'jpg', 'jpeg', 'png', 'css', 'js')
    QUALIFY row_number() OVER (
        PARTITION BY asset.line_id ORDER BY view.second DESC, view.line_id DESC
    ) = 1
),
viewed AS (
    SELECT page, count(*) AS views, coalesce(sum(size), 0)::BIGINT AS page_size
    FROM timed_lines
    WHERE page IS NOT NULL
    GROUP BY page
)
SELECT page, views, page_size, count(path) AS asset_requests, count(DISTINCT path) AS assets,
       coalesce(sum(size), 0)::BIGINT AS asset_size,
       (page_size + asset_size) / views AS mean_load_size
FROM viewed LEFT JOIN fetched USING (page)
GROUP BY page, views, page_size
