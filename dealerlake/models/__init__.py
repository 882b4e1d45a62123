"""Analytical models on the curated requests.

Parameters that grow with the data, such as per-dealer effects, are stored in tables and joined.
Model objects hold only a fixed number of parameters.
"""
