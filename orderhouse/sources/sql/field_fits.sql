CASE types[place]
    WHEN 't' THEN true
    WHEN 'b' THEN regexp_full_match(field, '-?[0-9]+') AND try_cast(field AS BIGINT) IS NOT NULL
    WHEN 'i' THEN regexp_full_match(field, '-?[0-9]+') AND try_cast(field AS INT) IS NOT NULL
    WHEN 'm' THEN regexp_full_match(field, '-?[0-9]{1,13}(\.[0-9]{1,2})?')
    WHEN 'd' THEN regexp_full_match(field, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND coalesce(year(try_cast(field AS DATE)) > 0, false)
END
