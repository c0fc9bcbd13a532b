"""Delay classifiers: training, experiments, explainability and saved model bundles."""
