SELECT patient_id, treatment, sessions, treatment_label, diagnoses_label FROM (@labelled_courses)
