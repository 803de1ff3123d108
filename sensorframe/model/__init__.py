"""Recurrent activity classifier. Examples stay on the executors; only weights and aggregated sums are transferred."""
