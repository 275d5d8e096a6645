"""Predictive models, hyperparameter tuning and evaluation."""
