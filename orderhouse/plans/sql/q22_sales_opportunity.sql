WITH chosen AS (
    SELECT c_custkey, c_acctbal, left(c_phone, 2) AS cntrycode
    FROM wh_customer
    WHERE c_acctbal > 0 AND cntrycode IN ('13', '17', '18', '23', '29', '30', '31')
    QUALIFY c_acctbal * count(*) OVER () > sum(c_acctbal) OVER ()
)
SELECT cntrycode, count(*) AS numcust, sum(c_acctbal) AS totacctbal
FROM chosen ANTI JOIN wh_orders ON o_custkey = c_custkey
GROUP BY ALL
ORDER BY cntrycode
