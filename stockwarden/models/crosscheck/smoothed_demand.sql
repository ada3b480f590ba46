WITH series AS (
    SELECT store_id, product_id, list([units_sold, 0] ORDER BY event_date) AS points,
           unnest(range(1, 10)) / 10 AS alpha
    FROM {passed_inventory}
    WHERE units_sold IS NOT NULL AND event_date <= DATE '2024-06-30'
    GROUP BY store_id, product_id
), tried AS (
    SELECT store_id, product_id, len(points) AS observations, alpha,
           list_reduce(points, lambda state, point: [
               state[1] + alpha * (point[1] - state[1]),
               state[2] + (point[1] - state[1]) * (point[1] - state[1])]) AS final
    FROM series
), close_to_best AS (
    SELECT * EXCLUDE (final), final[1] AS forecast_units, final[2] AS squared_error
    FROM tried
    QUALIFY final[2] <= 1.000000001 * min(final[2]) OVER (PARTITION BY store_id, product_id)
)
SELECT DISTINCT ON (store_id, product_id) * FROM close_to_best ORDER BY alpha
