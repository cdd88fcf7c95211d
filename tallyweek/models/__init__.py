"""Distributed training and inference for user behaviour models."""
