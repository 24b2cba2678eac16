WITH events AS (FROM raw_viewership_data),
$timeline,
panel AS (
    SELECT mac, count(*) OVER () / ceil(count(*) OVER () / 10) AS weight
    FROM (SELECT DISTINCT mac FROM timed WHERE mac IS NOT NULL)
    QUALIFY row_number() OVER (ORDER BY sha256(mac)) <= ceil(count(*) OVER () / 10)
)
SELECT channel, date, count(DISTINCT mac) AS panel_viewers,
    count(DISTINCT mac) * weight AS projected_viewers, count(*) * weight AS projected_trp
FROM watched JOIN panel USING (mac)
GROUP BY channel, date, weight
