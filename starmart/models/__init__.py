"""Predictive models trained on historical sessions and sales."""
