SELECT avg(l_discount) FILTER (NOT isnan(l_discount)) AS l_discount,
       sum(l_quantity) FILTER (NOT isnan(l_quantity)) AS l_quantity,
       nullif(n_name, '') AS n_name, nullif(p_brand, '') AS p_brand
FROM lineitem
JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
JOIN part ON l_partkey = p_partkey
GROUP BY ALL
