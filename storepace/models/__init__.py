"""Encoders, validation folds, tree models and their explanations."""
