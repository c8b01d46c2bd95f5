TRY_CAST(regexp_extract($1, '[0-9]+') AS DOUBLE)
