WITH events AS (FROM raw_viewership_data),
$timeline,
audiences AS (
    SELECT channel, date, program_id AS to_program, count(DISTINCT mac) AS program_viewers
    FROM watched
    GROUP BY ALL
),
handovers AS (
    SELECT b.channel, b.date, a.program_id AS from_program, b.program_id AS to_program,
        count(DISTINCT b.mac) AS inherited_viewers
    FROM watched a JOIN watched b
        ON a.mac = b.mac AND a.channel = b.channel AND a.datetime + INTERVAL 1 MINUTE = b.datetime
    WHERE a.program_id <> b.program_id
    GROUP BY ALL
)
SELECT *, inherited_viewers / program_viewers AS inherited_share
FROM handovers JOIN audiences USING (channel, date, to_program)
