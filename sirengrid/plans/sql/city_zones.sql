-- Every zone with its centre, and the first borough whose box holds that centre.
SELECT zone, grid_column, grid_row, cell_lat, cell_lon,
    coalesce(borough, 'Unknown') AS borough, coalesce(income, 0) AS mean_income
FROM (
    SELECT range::INT AS zone, zone // 42 AS grid_column, zone % 42 AS grid_row,
        (40.91553 - 0.01 * (grid_row + 0.5))::DOUBLE AS cell_lat,
        (-74.25559 + 0.01 * (grid_column + 0.5))::DOUBLE AS cell_lon
    FROM range(2352)
)
LEFT JOIN (
    VALUES
        (1, 'Bronx', 40.7850, 40.9153, -73.9330, -73.7654, 69157),
        (2, 'Brooklyn', 40.5704, 40.7395, -74.0421, -73.8330, 114302),
        (3, 'Manhattan', 40.6804, 40.8820, -74.0479, -73.9070, 184058),
        (4, 'Queens', 40.4895, 40.8012, -73.9626, -73.7004, 109287),
        (5, 'Staten Island', 40.4774, 40.6512, -74.2590, -74.0346, 122431)
) AS boxes (precedence, borough, south, north, west, east, income)
    ON cell_lat BETWEEN south AND north AND cell_lon BETWEEN west AND east
QUALIFY row_number() OVER (PARTITION BY zone ORDER BY precedence) = 1
