"""Reusable DataFrame operators the study is assembled from."""
