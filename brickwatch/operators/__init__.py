"""Reusable, storage-agnostic DataFrame transformations.

Ranking and exact quantile operators are eager: calling them triggers Spark jobs.
"""
