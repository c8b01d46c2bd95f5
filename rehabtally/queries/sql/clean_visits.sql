@cleaned_records(visits)
