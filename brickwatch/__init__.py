"""Brickwatch: builder reliability, housing supply, price fairness and delay risk on Spark."""

__version__ = "0.1.0"
