"""Fare models: MLlib pipelines, evaluation by split, model search and scoring."""
