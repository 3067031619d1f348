"""DataFrame operators: cleaning, sampling, ranking, layout, metrics, features, models,
grid search and keyed upserts."""
