list_distinct(list_filter(
  list_transform(string_split(coalesce($1, ''), ','), lambda piece: @fold(piece)),
  lambda piece: piece <> ''))
