"""Preparing training data for language models: sharding, token files,
packing, search, quality, toxicity, URL and near-duplicate operators."""
