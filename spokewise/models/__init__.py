"""Training, evaluation, persistence and versioning of trip duration models."""
