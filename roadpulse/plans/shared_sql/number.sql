-- The value of a number text, or null.
CASE WHEN regexp_full_match(<text>, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
      AND isfinite(TRY_CAST(<text> AS DOUBLE))
     THEN TRY_CAST(<text> AS DOUBLE) END
