"""Operators that prepare text for training language models: near-duplicate joins,
fingerprints, quality and toxicity models, page extraction, mixing, packing and archives."""
