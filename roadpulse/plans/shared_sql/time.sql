-- The UTC time that a time text names, or null.
CASE WHEN regexp_full_match(
              <text>, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(Z|[+-]((0\d|1[0-7])(:?[0-5]\d)?|18(:?00)?))')
      AND <text>[1:4] != '0000'
     THEN TRY_CAST(<text>[1:19] AS TIMESTAMP) - to_minutes(if(<text>[20] = '-', -1, 1) * (
              60 * coalesce(TRY_CAST(<text>[21:22] AS INT), 0)
              + coalesce(TRY_CAST(ltrim(<text>[23:], ':') AS INT), 0))) END
