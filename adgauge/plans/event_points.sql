-- The points of an event, as an expression.
CASE WHEN is_click THEN 10
     WHEN isnan(watched) THEN 0
     ELSE greatest(least(floor((watched * 5::FLOAT)::DOUBLE + 0.5), 2147483647), -2147483648)
END::INT
