WITH routes AS (
    SELECT product_name, count(*) AS conversions,
           array_to_string(
               list_filter(sources, lambda source, i: i = 1 OR source != sources[i - 1]), '=>'
           ) AS route
    FROM usable_paths WHERE converted GROUP BY product_name, route
)
SELECT product_name,
       row_number() OVER (PARTITION BY product_name ORDER BY conversions DESC, route) AS place,
       route, conversions, conversions / sum(conversions) OVER (PARTITION BY product_name) AS share
FROM routes
QUALIFY place <= 20
