"""Features, training, storage, scoring and evaluation of the delay models."""
