list_sort(list_distinct(
  list_filter(string_split(coalesce($1, ''), ','), lambda piece: piece <> '')))
