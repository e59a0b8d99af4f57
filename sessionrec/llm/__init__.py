"""Operators that turn a raw web corpus into training sequences for language models."""
