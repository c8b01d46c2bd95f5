trim(regexp_replace(
  replace(replace(replace(
    translate(
      array_to_string(list_transform(
        regexp_extract_all(lower($1), '(?s)[ -~\p{Latin}\x{300}-\x{36f}]+|.'),
        lambda run: if(regexp_matches(run, '[\p{Latin}\x{300}-\x{36f}]'), strip_accents(run), run)
      ), ''),
      'ıøłđ', 'iold'),
    'ß', 'ss'), 'æ', 'ae'), 'œ', 'oe'),
  '[\t-\r\x{85}\pZ]+', ' ', 'g'))
