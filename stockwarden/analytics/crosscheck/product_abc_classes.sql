SELECT product_id, revenue_cents, row_number() OVER ranking AS revenue_rank,
       sum(revenue_cents) OVER ranking / nullif(total, 0) AS cumulative_share,
       CASE WHEN 100 * (sum(revenue_cents) OVER ranking - revenue_cents) < 80 * total THEN 'A'
            WHEN 100 * (sum(revenue_cents) OVER ranking - revenue_cents) < 95 * total THEN 'B'
            ELSE 'C' END AS abc_class
FROM (
    SELECT product_id,
           sum(coalesce(round(units_sold * price * 100), 0)::BIGINT)::BIGINT AS revenue_cents,
           sum(revenue_cents) OVER () AS total
    FROM {passed_inventory}
    GROUP BY product_id
)
WINDOW ranking AS (ORDER BY revenue_cents DESC, product_id)
