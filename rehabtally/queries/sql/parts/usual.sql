mode($1 ORDER BY $1)
