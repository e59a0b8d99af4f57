"""Compositions of operators used by several jobs: rule lists, ranker features and datasets."""
