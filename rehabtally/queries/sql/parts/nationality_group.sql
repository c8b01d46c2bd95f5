CASE
  WHEN nationality = 'Türkiye' THEN 'Türk'
  WHEN nationality IN ('Tokelau', 'Azerbaycan', 'Libya', 'Arnavutluk') THEN 'Yabancı'
  ELSE 'Diğer'
END
