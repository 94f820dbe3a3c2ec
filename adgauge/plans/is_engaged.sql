-- Whether a window's 32-bit avg_score passes the filter, as an expression.
NOT isnan(avg_score) AND avg_score::DOUBLE > 0.05::DOUBLE
