"""Relational operators over landed rows, the typed journal and the enriched journal."""
