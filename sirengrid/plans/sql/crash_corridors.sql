WITH RECURSIVE hot AS (
    SELECT as_cell(lat, lon, 0.0025, 223, 168) AS cell_id, count(*) AS n_crashes
    FROM typed_crash_rows
    WHERE year(event_date) >= 2018 AND zone IS NOT NULL AND cell_id IS NOT NULL
    GROUP BY cell_id
    QUALIFY n_crashes > avg(n_crashes) OVER ()
),
touching AS (
    SELECT a.cell_id AS here, b.cell_id AS there
    FROM hot AS a
    JOIN hot AS b
        ON abs(a.cell_id // 168 - b.cell_id // 168) <= 1
        AND abs(a.cell_id % 168 - b.cell_id % 168) <= 1
),
reachable AS (
    SELECT cell_id, cell_id AS reached FROM hot
    UNION
    SELECT cell_id, there FROM reachable JOIN touching ON here = reached
)
SELECT cell_id, n_crashes, min(reached) AS corridor_id,
    count(*) OVER (PARTITION BY corridor_id) AS corridor_cells,
    (sum(n_crashes) OVER (PARTITION BY corridor_id))::BIGINT AS corridor_crashes
FROM hot
JOIN reachable USING (cell_id)
GROUP BY cell_id, n_crashes
