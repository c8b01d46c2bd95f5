FROM (VALUES
  (1, 'Çocuk (0-18)', 0, 18),
  (2, 'Genç (19-30)', 18, 30),
  (3, 'Orta yaş (30-50)', 30, 50),
  (4, '50-60', 50, 60),
  (5, '60-70', 60, 70),
  (6, '70+', 70, 120)
) AS age_groups("position", age_group, above, up_to)
