"""DataFrame operators: ordering, splits, text, profiles, metrics, factors, features, models."""
