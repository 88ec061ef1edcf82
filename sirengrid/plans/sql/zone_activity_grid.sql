SELECT zone, grid_column, grid_row,
    (-74.25559 + 0.01 * grid_column)::DOUBLE AS xmin,
    (-74.25559 + 0.01 * (grid_column + 1))::DOUBLE AS xmax,
    (40.91553 - 0.01 * (grid_row + 1))::DOUBLE AS ymin,
    (40.91553 - 0.01 * grid_row)::DOUBLE AS ymax,
    cell_lat, cell_lon,
    (SELECT count(*) FROM located_call_rows AS c WHERE c.zone = z.zone) AS n_calls,
    (
        SELECT coalesce(sum(accident_count), 0)::BIGINT
        FROM crash_zone_counts AS c
        WHERE c.zone = z.zone
    ) AS n_crashes
FROM city_zones AS z
