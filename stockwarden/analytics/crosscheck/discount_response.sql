SELECT category, count(*) AS row_count, count(DISTINCT (store_id, product_id)) AS pair_count,
       round(sum(x * y) FILTER (varies) / sum(x * x) FILTER (varies), 6) AS slope
FROM (
    SELECT *, min(discount) OVER pair < max(discount) OVER pair AS varies,
           discount / 100 - avg(discount / 100) OVER pair AS x,
           ln(1 + units_sold) - avg(ln(1 + units_sold)) OVER pair AS y
    FROM {passed_inventory}
    WHERE NOT stockout_flag AND units_sold IS NOT NULL AND discount IS NOT NULL
    WINDOW pair AS (PARTITION BY category, store_id, product_id)
)
GROUP BY ALL
