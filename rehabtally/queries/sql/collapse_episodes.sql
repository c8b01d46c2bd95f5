WITH cleaned AS (@clean_visits)
@episodes_of(cleaned)
