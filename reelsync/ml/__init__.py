"""Rating regression: categorical features from the location ratings, fitted with MLlib."""
