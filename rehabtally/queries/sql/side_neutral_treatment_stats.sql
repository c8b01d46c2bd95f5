WITH sideless AS (
  SELECT * REPLACE (
    trim(regexp_replace(array_to_string(list_filter(
      regexp_extract_all(treatment, '(?s)[\pL\pN_]+|.'), lambda word: word <> 'sag'
    ), ''), ' +', ' ', 'g')) AS treatment
  )
  FROM (@clean_visits)
), episodes AS (@episodes_of(sideless))
@baselines_of(episodes)
