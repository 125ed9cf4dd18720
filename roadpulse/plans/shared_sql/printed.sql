-- A double as its shortest decimal, with an exponent below 0.001 and from 10^7.
CASE WHEN <x> = 0 OR (abs(<x>) >= 1e-3 AND abs(<x>) < 1e7) THEN <x>::VARCHAR
     ELSE regexp_replace(
         [text FOR text IN [printf('%.' || n || 'e', <x>) FOR n IN range(1, 17)] IF text::DOUBLE = <x>][1],
         'e\+?(-?)0*', 'E\1') END
