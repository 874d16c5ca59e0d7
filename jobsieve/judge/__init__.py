"""Scoring layer 3: prompts, providers and verdicts for the LLM judge."""
