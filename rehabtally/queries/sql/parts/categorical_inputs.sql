unnest(range(6)) AS block,
unnest(['treatment_label', 'diagnoses', 'sites', 'department', 'allergies', 'conditions'])
  AS feature,
unnest([treatment_label, diagnoses, sites, department, allergies, conditions]) AS category
