"""Preparing text corpora for training language models: formatting, scoring,
language identification, filtering, deduplication and mixing as Spark jobs."""
