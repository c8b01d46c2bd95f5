-- The rows of the table $1 with a cleaned treatment, minutes and condition_count.
SELECT
  * REPLACE (
    trim(regexp_replace(array_to_string(list_filter(
      regexp_extract_all(@fold(treatment), '(?s)[\pL\pN_]+|.'), lambda word: word <> 'sol'
    ), ''), ' +', ' ', 'g')) AS treatment
  ),
  @first_number(minutes_text) AS minutes,
  len(list_filter(
    string_split(coalesce(conditions, ''), ','),
    lambda piece: regexp_matches(piece, '[^\t-\r\x{85}\pZ]')
  )) AS condition_count
FROM $1
