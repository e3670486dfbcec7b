SELECT c_mktsegment, count(*) AS order_count,
       CAST(sum(TRY_CAST(CAST(o_totalprice AS VARCHAR) AS DECIMAL(18, 2))) AS DECIMAL(28, 2)) AS revenue
FROM orders JOIN customer ON o_custkey = c_custkey
WHERE o_orderstatus = 'O'
GROUP BY ALL
