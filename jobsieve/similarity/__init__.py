"""Scoring layer 2: semantic duplicate detection using cosine similarity of sentence embeddings."""
