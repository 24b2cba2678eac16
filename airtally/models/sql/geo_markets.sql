WITH RECURSIVE events AS (FROM raw_viewership_data),
$timeline,
visits AS (
    SELECT DISTINCT mac, floor(latitude * 8)::INT AS cell_lat, floor(longitude * 8)::INT AS cell_lon
    FROM parsed
    WHERE mac IS NOT NULL AND has_position
),
cells AS (SELECT cell_lat, cell_lon, count(*) AS cell_devices FROM visits GROUP BY ALL),
reachable AS (
    SELECT cell_lat, cell_lon, cell_lat AS lat, cell_lon AS lon FROM cells
    UNION
    SELECT r.cell_lat, r.cell_lon, c.cell_lat, c.cell_lon
    FROM reachable r JOIN cells c ON abs(r.lat - c.cell_lat) <= 1 AND abs(r.lon - c.cell_lon) <= 1
),
placed AS (
    SELECT cell_lat, cell_lon, min(lat) AS market_lat, first(lon ORDER BY lat, lon) AS market_lon
    FROM reachable
    GROUP BY cell_lat, cell_lon
),
markets AS (
    SELECT market_lat, market_lon, count(DISTINCT (cell_lat, cell_lon)) AS market_cells,
        count(DISTINCT mac) AS market_devices
    FROM visits JOIN placed USING (cell_lat, cell_lon)
    GROUP BY market_lat, market_lon
)
SELECT cell_lat, cell_lon, market_lat, market_lon, market_cells, cell_devices, market_devices
FROM cells JOIN placed USING (cell_lat, cell_lon) JOIN markets USING (market_lat, market_lon)
