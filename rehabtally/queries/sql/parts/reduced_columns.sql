avg(age::DOUBLE) AS age,
avg(minutes) AS minutes,
avg(condition_count::DOUBLE) AS condition_count,
@usual(sex) AS sex,
@usual(blood_type) AS blood_type,
@usual(nationality) AS nationality,
@usual(conditions) AS conditions,
@usual(department) AS department,
@usual(allergies) AS allergies,
@usual(diagnoses) AS diagnoses,
@usual(sessions_text) AS sessions_text,
@usual(sites) AS sites,
@usual(minutes_text) AS minutes_text
