WITH span AS (
    SELECT make_date(greatest(1998, year(max(l_receiptdate))), 12, 31) - DATE '1992-01-01' AS days
    FROM wh_lineitem
),
dates AS (SELECT DATE '1992-01-01' + unnest(range(days + 1))::INT AS d FROM span)
SELECT d - DATE '1969-12-31' AS day_key, strftime(d, '%Y-%m-%d') AS iso_text,
       year(d)::INT AS year_no, (12 * (year(d) - 1970) + month(d))::INT AS month_no,
       ((dayofyear(d) + 2) // 7 + 1)::INT AS week_no, day(d)::INT AS day_no
FROM dates
