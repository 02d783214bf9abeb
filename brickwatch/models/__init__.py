"""Delay classifiers: data preparation, training, evaluation and explainability."""
