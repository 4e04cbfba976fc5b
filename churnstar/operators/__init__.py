"""DataFrame-in, DataFrame-out building blocks: cleaning, keys, normalisation,
checks, change feeds, warehouse builders, features, sampling, models and
metrics."""
