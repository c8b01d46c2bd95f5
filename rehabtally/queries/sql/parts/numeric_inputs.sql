unnest(['age', 'condition_count', 'minutes']) AS feature,
unnest([age, condition_count, minutes]::DOUBLE[]) AS value
