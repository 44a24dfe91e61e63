"""Tree-model classification on MLlib: features, models and metrics."""
