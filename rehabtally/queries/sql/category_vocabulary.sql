WITH training AS (@model_input)
@vocabulary_of(training)
