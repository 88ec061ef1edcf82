WITH years AS (
    SELECT zone, year(event_date)::INT AS event_year, count(*) AS n_calls,
        sum(response_time_in_minutes)::DOUBLE / count(*) AS avg_response_time,
        (rank() OVER (PARTITION BY event_year ORDER BY avg_response_time))::INT AS year_rank
    FROM training_frame
    GROUP BY zone, event_year
)
SELECT this.*, this.avg_response_time - earlier.avg_response_time AS minutes_change,
    this.year_rank - earlier.year_rank AS rank_change
FROM years AS this
LEFT JOIN years AS earlier ON earlier.zone = this.zone AND earlier.event_year = this.event_year - 1
