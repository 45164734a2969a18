WITH days AS (
    SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2026-03-01', DATE '2026-03-30', INTERVAL 1 DAY) AS g(d)
), series AS (
    SELECT p.publisher_id, d.day, count(e.event_id) AS n
    FROM (SELECT DISTINCT publisher_id FROM stage_events_full WHERE event_date <= DATE '2026-03-30') AS p CROSS JOIN days AS d
    LEFT JOIN stage_events_full AS e ON e.publisher_id = p.publisher_id AND e.event_date = d.day
    GROUP BY ALL
), splits AS (
    SELECT s.publisher_id, c.day AS shift_date, avg(n) FILTER (s.day < c.day) AS level_before, avg(n) FILTER (s.day >= c.day) AS level_after,
        var_pop(n) * 30 AS spread,
        var_pop(n) FILTER (s.day < c.day) * count(*) FILTER (s.day < c.day)
            + var_pop(n) FILTER (s.day >= c.day) * count(*) FILTER (s.day >= c.day) AS rest
    FROM series AS s CROSS JOIN days AS c
    WHERE c.day BETWEEN DATE '2026-03-08' AND DATE '2026-03-24'
    GROUP BY ALL
)
SELECT publisher_id, shift_date, level_before, level_after, 1 - rest / spread AS explained_share
FROM (SELECT *, row_number() OVER (PARTITION BY publisher_id ORDER BY round(rest, 6), shift_date) AS rn FROM splits WHERE spread > 0)
WHERE rn = 1
