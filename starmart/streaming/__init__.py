"""Continuous loading of order lines and running revenue totals."""
