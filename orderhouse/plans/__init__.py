"""The 22 business queries, their SQL variants, the standard reports and parameter sweeps.

Each query takes a `Warehouse` and keyword parameters, and returns a DataFrame. In all queries,
nulls never satisfy a predicate, duplicate rows are counted, string comparisons are exact and
monetary values are summed as exact decimals. No query uses a broadcast hint, so Spark broadcasts a
join side only after checking its size. On large tables, a query first materializes its most
selective side to get an accurate size, and samples its join keys to detect skew.
"""
